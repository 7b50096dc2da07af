-- uses: listing_facts
SELECT
    snapshot_date,
    count(*) AS listings,
    count(DISTINCT host_id) AS hosts,
    100.0 * count(*) FILTER (portfolio >= 10) / nullif(count(host_id), 0) AS large_host_pct
FROM (
    SELECT *, count(host_id) OVER (PARTITION BY snapshot_date, host_id) AS portfolio
    FROM listing_facts
)
GROUP BY ALL
