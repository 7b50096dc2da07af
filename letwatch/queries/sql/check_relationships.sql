-- uses: listing_facts, rent_by_area_quarter, rent_by_district_quarter, registry_licences, registry_by_area
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stage_listings', 'neighbourhood', neighbourhood
    FROM stage_listings ANTI JOIN area_mapping USING (neighbourhood)
    UNION ALL
    SELECT 'listing_facts', 'area_id', area_id
    FROM listing_facts ANTI JOIN area_mapping USING (area_id)
    UNION ALL
    SELECT 'rent_by_area_quarter', 'area_id', area_id
    FROM rent_by_area_quarter ANTI JOIN area_mapping USING (area_id)
    UNION ALL
    SELECT 'registry_licences', 'area_id', area_id
    FROM registry_licences ANTI JOIN area_mapping USING (area_id)
    UNION ALL
    SELECT 'registry_by_area', 'area_id', area_id
    FROM registry_by_area ANTI JOIN area_mapping USING (area_id)
    UNION ALL
    SELECT 'rent_by_district_quarter', 'district_id', district_id
    FROM rent_by_district_quarter ANTI JOIN area_mapping USING (district_id)
) t (table_name, column_name, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
