-- uses: stage_listings
SELECT *, count(*) AS row_count
FROM (
    SELECT 'area_mapping', 'area_id', area_id FROM area_mapping
    UNION ALL
    SELECT 'area_mapping', 'neighbourhood', neighbourhood FROM area_mapping
    UNION ALL
    SELECT 'area_mapping', 'area_label', area_label FROM area_mapping
    UNION ALL
    SELECT 'stage_listings', 'listing_id', listing_id::VARCHAR
    FROM stage_listings
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM stage_listings)
) t (table_name, column_name, key_value)
GROUP BY ALL
HAVING count(key_value) > 1
