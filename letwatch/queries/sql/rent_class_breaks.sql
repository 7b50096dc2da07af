-- uses: rent_by_area_quarter, rent_by_district_quarter
SELECT
    unnest([0, 1, 2, 3, 4, 5]) AS break_no,
    unnest(quantile_cont(rent_per_m2, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS break_value
FROM (
    FROM rent_by_area_quarter SEMI JOIN area_mapping USING (area_id)
    UNION ALL
    FROM rent_by_district_quarter SEMI JOIN area_mapping USING (district_id)
)
WHERE quarter_start = DATE '2026-01-01'
HAVING count(rent_per_m2) > 0
