-- uses: stage_listings, stage_calendar, stage_rent, stage_dwellings
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stage_listings', concat(listing_id, '|', snapshot_date) FROM stage_listings
    UNION ALL
    SELECT 'stage_calendar', concat(listing_id, '|', calendar_date, '|', snapshot_date)
    FROM stage_calendar
    UNION ALL
    SELECT 'stage_rent', concat(stat_id, '|', period_id, '|', territory_id) FROM stage_rent
    UNION ALL
    SELECT 'stage_dwellings', concat(census_district, '|', period) FROM stage_dwellings
) t (table_name, key_value)
GROUP BY ALL
HAVING count(*) > 1
