SELECT
    table_name,
    newest_loaded_at,
    epoch(TIMESTAMP '2026-11-01' - newest_loaded_at) / 86400 AS age_days,
    CASE
        WHEN age_days IS NULL OR age_days > error_after THEN 'error'
        WHEN age_days > warn_after THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT 'listings', max(loaded_at), 100, 130 FROM listings
    UNION ALL
    SELECT 'listing_calendar', max(loaded_at), 100, 130 FROM listing_calendar
    UNION ALL
    SELECT 'licence_registry', max(loaded_at), 100, 130 FROM licence_registry
    UNION ALL
    SELECT 'rent_stats', max(loaded_at), 7, 30 FROM rent_stats
    UNION ALL
    SELECT 'tourist_dwellings', max(loaded_at), 200, 400 FROM tourist_dwellings
) t (table_name, newest_loaded_at, warn_after, error_after)
