-- uses: rent_by_area_quarter, registry_trend, dwellings_by_district
SELECT
    *,
    series_value / nullif(
        arg_min(series_value, series_date)
            FILTER (series_date >= DATE '2020-07-01' AND series_date < DATE '2020-10-01')
            OVER (PARTITION BY series),
        0
    ) * 100 AS index_value
FROM (
    SELECT 'rent_per_m2' AS series, quarter_start AS series_date, avg(rent_per_m2) AS series_value
    FROM rent_by_area_quarter
    GROUP BY quarter_start
    UNION ALL
    SELECT 'case_files', edition, case_files FROM registry_trend
    UNION ALL
    SELECT 'dwellings', period, sum(dwellings) FROM dwellings_by_district GROUP BY period
)
WHERE series_value IS NOT NULL
