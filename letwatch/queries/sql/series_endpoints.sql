-- uses: macro_series_index
SELECT
    series,
    min(series_date) AS first_date,
    round(first(series_value ORDER BY series_date), 1) AS first_value,
    max(series_date) AS last_date,
    round(last(series_value ORDER BY series_date), 1) AS last_value
FROM macro_series_index
GROUP BY series
