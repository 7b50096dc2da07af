-- uses: licence_categories
SELECT
    listing_id, latitude, longitude, listing_name, coalesce(area_label, '') AS area_label,
    f.room_type, f.accommodates, f.minimum_nights, price, f.licence, licence_number, in_registry,
    registered_places, distance_m, sharing_listings, sharing_hosts, f.host_id,
    count(f.host_id) OVER (PARTITION BY f.host_id) AS host_listings,
    category
FROM listing_facts f
JOIN listing_licence_checks USING (listing_id, snapshot_date, area_id)
JOIN licence_categories USING (listing_id, snapshot_date, area_id)
LEFT JOIN area_mapping USING (area_id)
WHERE snapshot_date = DATE '2026-06-24'
QUALIFY latitude IS NOT NULL
