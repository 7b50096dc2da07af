-- uses: latest_snapshot, licence_categories, shared_licence_groups
SELECT
    listing_id,
    if(category = 'nonexistent', 'nonexistent_number', 'shared_on_site') AS reason,
    licence_number,
    host_id,
    count(host_id) OVER (PARTITION BY host_id) AS host_flagged,
    area_id,
    coalesce(district_id, '') AS district_id
FROM latest_snapshot
JOIN licence_categories USING (listing_id, snapshot_date, area_id)
JOIN declared_licences USING (listing_id, snapshot_date)
LEFT JOIN shared_licence_groups USING (licence_number)
LEFT JOIN area_mapping USING (area_id)
WHERE category = 'nonexistent' OR pattern = 'possible_duplicate'
