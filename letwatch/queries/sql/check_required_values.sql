-- uses: stage_listings, stage_calendar, stage_rent, stage_dwellings, registry_licences
SELECT table_name, column_name, checked_rows, checked_rows - filled AS null_rows
FROM (
    SELECT 'stage_listings', 'listing_id', count(*), count(listing_id) FROM stage_listings
    UNION ALL
    SELECT 'stage_listings', 'neighbourhood', count(*), count(neighbourhood) FROM stage_listings
    UNION ALL
    SELECT 'stage_calendar', 'listing_id', count(*), count(listing_id) FROM stage_calendar
    UNION ALL
    SELECT 'stage_calendar', 'calendar_date', count(*), count(calendar_date) FROM stage_calendar
    UNION ALL
    SELECT 'stage_rent', 'metric_name', count(*), count(metric_name) FROM stage_rent
    UNION ALL
    SELECT 'stage_rent', 'period_id', count(*), count(period_id) FROM stage_rent
    UNION ALL
    SELECT 'stage_rent', 'territory_id', count(*), count(territory_id) FROM stage_rent
    UNION ALL
    SELECT 'stage_registry', 'case_file', count(*), count(case_file) FROM stage_registry
    UNION ALL
    SELECT 'stage_dwellings', 'census_district', count(*), count(census_district) FROM stage_dwellings
    UNION ALL
    SELECT 'registry_located', 'area_id', count(*), count(area_id) FROM registry_located
    UNION ALL
    SELECT 'registry_licences', 'area_id', count(*), count(area_id) FROM registry_licences
) t (table_name, column_name, checked_rows, filled)
