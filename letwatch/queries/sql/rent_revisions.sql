WITH figures AS (
    SELECT
        snapshot_date, stat_id, period_id, territory_id,
        max(TRY_CAST(cell_value AS DOUBLE)) FILTER (
            regexp_full_match(cell_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(cell_value AS DOUBLE))
        ) AS figure
    FROM rent_stats
    WHERE stat_id IS NOT NULL AND period_id IS NOT NULL AND territory_id IS NOT NULL
    GROUP BY ALL
), dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM rent_stats)
), earlier AS (
    SELECT d.snapshot_date, stat_id, period_id, territory_id, figure AS previous_value
    FROM figures f
    JOIN dates d ON d.previous_date = f.snapshot_date
)
SELECT
    snapshot_date, stat_id, period_id, territory_id, previous_date, previous_value,
    figure AS new_value,
    CASE
        WHEN previous_value IS NULL THEN 'added'
        WHEN figure IS NULL THEN 'withdrawn'
        ELSE 'revised'
    END AS revision
FROM (
    SELECT * FROM figures FULL JOIN earlier USING (snapshot_date, stat_id, period_id, territory_id)
)
JOIN dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND previous_value IS DISTINCT FROM figure
