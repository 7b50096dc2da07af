SELECT
    stat_id,
    CASE stat_id
        WHEN 'b37xv8wcjh' THEN 'rent_price_monthly'
        WHEN '5ibudgqbrb' THEN 'rent_price_per_m2'
        ELSE stat_id
    END AS metric_name,
    period_id,
    period_type,
    CASE WHEN regexp_full_match(period_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND period_day >= '0001'
        THEN TRY_CAST(period_day AS DATE) END AS period_start,
    territory_id,
    territory_type,
    territory_label,
    CASE WHEN regexp_full_match(cell_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(cell_value AS DOUBLE)) THEN TRY_CAST(cell_value AS DOUBLE) END
        AS rent_value,
    snapshot_date,
    loaded_at
FROM (SELECT *, left(split_part(period_id, '_', 3), 10) AS period_day FROM rent_stats)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM rent_stats)
