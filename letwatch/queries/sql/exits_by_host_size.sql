-- uses: listing_facts, snapshot_sequence
WITH followed AS (
    SELECT f.snapshot_date, f.host_id, later.listing_id IS NULL AS exited,
        count(*) OVER (PARTITION BY f.snapshot_date, f.host_id) AS portfolio
    FROM listing_facts f
    JOIN snapshot_sequence s ON s.previous_date = f.snapshot_date
    LEFT JOIN listing_facts later
        ON later.listing_id = f.listing_id AND later.snapshot_date = s.snapshot_date
)
SELECT snapshot_date,
    CASE
        WHEN host_id IS NULL THEN 'unknown'
        WHEN portfolio >= 10 THEN 'large'
        WHEN portfolio > 1 THEN 'small'
        ELSE 'single'
    END AS host_size,
    count(DISTINCT host_id) AS hosts,
    count(*) AS listings,
    count(*) FILTER (exited) AS exits,
    100 * avg(exited::INT) AS exit_pct
FROM followed
GROUP BY 1, 2
