-- uses: licence_categories
WITH origins AS (
    SELECT
        ['valid', 'nonexistent', 'seasonal', 'unregistered', 'unlicensed'] AS categories,
        unnest(categories) AS from_category
), moves AS (
    SELECT a.listing_id, a.category AS from_category, coalesce(b.category, 'gone') AS to_category
    FROM licence_categories a
    LEFT JOIN licence_categories b
        ON b.listing_id = a.listing_id AND b.snapshot_date = DATE '2026-06-24'
    WHERE a.snapshot_date = DATE '2025-09-14'
)
SELECT from_category, to_category, count(listing_id) AS listings
FROM (SELECT from_category, unnest(categories || ['gone']) AS to_category FROM origins)
LEFT JOIN moves USING (from_category, to_category)
GROUP BY ALL
