-- uses: check_required_values, check_unique_keys, check_grain, check_accepted_values, check_ranges, check_relationships, check_mapping_coverage
SELECT
    check_kind,
    table_name,
    column_name,
    sum(amount)::BIGINT AS failures,
    CASE
        WHEN failures = 0 THEN 'pass'
        WHEN check_kind = 'required' AND column_name = 'area_id' THEN 'warn'
        ELSE 'error'
    END AS status
FROM (
    SELECT 'required', table_name, column_name, null_rows FROM check_required_values
    UNION ALL
    SELECT 'unique', table_name, column_name, 1 FROM check_unique_keys
    UNION ALL
    SELECT 'grain', table_name, '', 1 FROM check_grain
    UNION ALL
    SELECT 'accepted', table_name, column_name, 1 FROM check_accepted_values
    UNION ALL
    SELECT 'range', table_name, column_name, row_count FROM check_ranges
    UNION ALL
    SELECT 'relationship', table_name, column_name, row_count FROM check_relationships
    UNION ALL
    SELECT 'coverage', 'stage_listings', 'neighbourhood', 1
    FROM check_mapping_coverage
    WHERE NOT passed
    UNION ALL
    VALUES
        ('unique', 'area_mapping', 'area_id', 0),
        ('unique', 'area_mapping', 'neighbourhood', 0),
        ('unique', 'area_mapping', 'area_label', 0),
        ('unique', 'stage_listings', 'listing_id', 0),
        ('grain', 'stage_listings', '', 0),
        ('grain', 'stage_calendar', '', 0),
        ('grain', 'stage_rent', '', 0),
        ('grain', 'stage_dwellings', '', 0),
        ('accepted', 'stage_listings', 'room_type', 0),
        ('accepted', 'stage_rent', 'metric_name', 0),
        ('range', 'stage_registry', 'longitude', 0),
        ('range', 'stage_registry', 'latitude', 0),
        ('range', 'registry_licences', 'licence_number', 0),
        ('relationship', 'stage_listings', 'neighbourhood', 0),
        ('relationship', 'listing_facts', 'area_id', 0),
        ('relationship', 'rent_by_area_quarter', 'area_id', 0),
        ('relationship', 'registry_licences', 'area_id', 0),
        ('relationship', 'registry_by_area', 'area_id', 0),
        ('relationship', 'rent_by_district_quarter', 'district_id', 0),
        ('coverage', 'stage_listings', 'neighbourhood', 0)
) t (check_kind, table_name, column_name, amount)
GROUP BY check_kind, table_name, column_name
