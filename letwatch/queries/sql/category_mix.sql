-- uses: licence_categories
SELECT snapshot_date, category, count(listing_id) AS listings, 100.0 * listings / total AS share_pct
FROM (
    SELECT
        snapshot_date,
        count(*) AS total,
        unnest(['valid', 'nonexistent', 'seasonal', 'unregistered', 'unlicensed']) AS category
    FROM licence_categories
    GROUP BY snapshot_date
)
LEFT JOIN licence_categories USING (snapshot_date, category)
GROUP BY snapshot_date, category, total
