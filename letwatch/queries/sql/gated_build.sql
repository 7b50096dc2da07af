-- uses: quality_report
-- Each table is listed with all the checked tables that it needs, directly or not.
WITH needs (table_name, upstream) AS (
    VALUES
        ('stage_listings', []),
        ('stage_calendar', []),
        ('stage_rent', []),
        ('stage_registry', []),
        ('stage_dwellings', []),
        ('registry_located', ['stage_registry']),
        ('dim_geography', []),
        ('dim_date', []),
        ('dim_property_type', ['stage_listings']),
        ('listing_facts', ['stage_listings']),
        ('rent_by_area_quarter', ['stage_rent']),
        ('rent_by_district_quarter', ['stage_rent']),
        ('registry_licences', ['stage_registry', 'registry_located']),
        ('registry_by_area', ['stage_registry', 'registry_located']),
        ('dwellings_by_district', ['stage_dwellings']),
        ('listing_licence_checks', [
            'stage_listings', 'listing_facts',
            'stage_registry', 'registry_located', 'registry_licences'
        ]),
        ('listing_history_replay', ['stage_listings']),
        ('price_changes', ['stage_listings']),
        ('area_quarter_mart', [
            'stage_listings', 'listing_facts',
            'stage_rent', 'rent_by_area_quarter'
        ])
), graded AS (
    SELECT
        table_name,
        count(*) FILTER (status = 'error') AS errors,
        count(*) FILTER (status = 'warn') AS warnings
    FROM quality_report
    GROUP BY table_name
)
SELECT
    table_name,
    CASE
        WHEN blocked THEN 'skipped'
        WHEN errors > 0 THEN 'failed'
        WHEN warnings > 0 THEN 'warned'
        ELSE 'ok'
    END AS status,
    CASE WHEN NOT blocked THEN coalesce(errors, 0) END AS failed_checks
FROM (
    SELECT
        table_name,
        EXISTS (FROM graded g WHERE errors > 0 AND list_contains(upstream, g.table_name)) AS blocked
    FROM needs
)
LEFT JOIN graded USING (table_name)
