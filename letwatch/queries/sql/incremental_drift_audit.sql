-- uses: listing_facts_incremental
WITH differing AS (SELECT * FROM listing_facts_incremental EXCEPT SELECT * FROM listing_facts)
SELECT
    f.snapshot_date,
    count(*) AS full_rows,
    count(i.listing_id) AS incremental_rows,
    full_rows - incremental_rows AS missing_rows,
    count(d.listing_id) AS stale_rows,
    missing_rows > 0 OR stale_rows > 0 AS needs_refresh
FROM listing_facts f
LEFT JOIN listing_facts_incremental i USING (listing_id, snapshot_date)
LEFT JOIN differing d USING (listing_id, snapshot_date)
GROUP BY f.snapshot_date
