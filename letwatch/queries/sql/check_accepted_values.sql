-- uses: stage_listings, stage_rent
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stage_listings', 'room_type', room_type
    FROM stage_listings
    WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
    UNION ALL
    SELECT 'stage_rent', 'metric_name', metric_name
    FROM stage_rent
    WHERE metric_name NOT IN ('rent_price_monthly', 'rent_price_per_m2')
) t (table_name, column_name, bad_value)
GROUP BY ALL
