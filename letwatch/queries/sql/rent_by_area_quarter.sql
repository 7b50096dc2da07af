-- uses: stage_rent
SELECT
    territory_id AS area_id,
    period_start AS quarter_start,
    max(rent_value) FILTER (metric_name = 'rent_price_monthly') AS rent_monthly,
    max(rent_value) FILTER (metric_name = 'rent_price_per_m2') AS rent_per_m2
FROM stage_rent
WHERE territory_type = 'Barri' AND period_type = 'Trimestre'
    AND territory_id IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
