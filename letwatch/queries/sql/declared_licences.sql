-- uses: licence_usage
SELECT
    listing_id, snapshot_date, licence_number, licence_type,
    coalesce(sharing_listings, 0) AS sharing_listings, coalesce(sharing_hosts, 0) AS sharing_hosts
FROM listing_declarations
LEFT JOIN licence_usage USING (snapshot_date, licence_number)
