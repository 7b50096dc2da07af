-- uses: listing_declarations
SELECT
    snapshot_date, licence_number,
    count(*) AS sharing_listings, count(DISTINCT host_id) AS sharing_hosts
FROM listing_declarations
WHERE licence_number IS NOT NULL
GROUP BY ALL
