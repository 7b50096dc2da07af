-- uses: stage_calendar, dim_geography, rent_by_district_quarter, registry_by_area, dwellings_by_district, listing_licence_checks, price_changes, area_quarter_mart
SELECT 'dim_date' AS table_name, DATE '2027-12-31' - DATE '2014-01-01' + 1 AS row_count
UNION ALL SELECT 'stage_listings', count(*) FROM stage_listings
UNION ALL SELECT 'stage_calendar', count(*) FROM stage_calendar
UNION ALL SELECT 'stage_rent', count(*) FROM stage_rent
UNION ALL SELECT 'stage_registry', count(*) FROM stage_registry
UNION ALL SELECT 'stage_dwellings', count(*) FROM stage_dwellings
UNION ALL SELECT 'registry_located', count(*) FROM registry_located
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_property_type', count(*) FROM dim_property_type
UNION ALL SELECT 'listing_facts', count(*) FROM listing_facts
UNION ALL SELECT 'rent_by_area_quarter', count(*) FROM rent_by_area_quarter
UNION ALL SELECT 'rent_by_district_quarter', count(*) FROM rent_by_district_quarter
UNION ALL SELECT 'registry_licences', count(*) FROM registry_licences
UNION ALL SELECT 'registry_by_area', count(*) FROM registry_by_area
UNION ALL SELECT 'dwellings_by_district', count(*) FROM dwellings_by_district
UNION ALL SELECT 'listing_licence_checks', count(*) FROM listing_licence_checks
UNION ALL SELECT 'listing_history_replay', count(*) FROM listing_history_replay
UNION ALL SELECT 'price_changes', count(*) FROM price_changes
UNION ALL SELECT 'area_quarter_mart', count(*) FROM area_quarter_mart
