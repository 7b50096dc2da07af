-- uses: rent_by_area_quarter
SELECT
    if(area_id IS NULL, 'city', 'area') AS scope,
    coalesce(area_id, '') AS area_id,
    coalesce(area_label, '') AS area_label,
    c AS rent_per_m2,
    CASE WHEN a > 0 AND b > 0 THEN (sqrt(b / a) - 1) * 100 END AS growth_before_pct,
    CASE WHEN b > 0 AND c > 0 THEN (sqrt(c / b) - 1) * 100 END AS growth_after_pct
FROM (
    SELECT
        area_id,
        avg(rent_per_m2) FILTER (quarter_start = DATE '2022-01-01') AS a,
        avg(rent_per_m2) FILTER (quarter_start = DATE '2024-01-01') AS b,
        avg(rent_per_m2) FILTER (quarter_start = DATE '2026-01-01') AS c
    FROM rent_by_area_quarter
    GROUP BY ROLLUP (area_id)
) r
LEFT JOIN area_mapping m USING (area_id)
WHERE r.area_id IS NULL OR (m.area_id IS NOT NULL AND a > 0 AND b > 0 AND c > 0)
