-- uses: licence_categories, rent_by_district_quarter, registry_by_area, dwellings_by_district
WITH rents AS (
    SELECT
        district_id,
        avg(rent_per_m2) FILTER (quarter_start = DATE '2022-01-01') AS a,
        avg(rent_per_m2) FILTER (quarter_start = DATE '2024-01-01') AS b,
        avg(rent_per_m2) FILTER (quarter_start = DATE '2026-01-01') AS c
    FROM rent_by_district_quarter
    GROUP BY district_id
), supply AS (
    SELECT
        district_id,
        count(*) AS total,
        count(*) FILTER (category = 'seasonal') AS seasonal,
        count(*) FILTER (irregular) AS irregular
    FROM licence_categories
    JOIN area_mapping USING (area_id)
    WHERE snapshot_date = DATE '2026-03-21'
    GROUP BY district_id
), registered AS (
    SELECT district_id, sum(case_files)::BIGINT AS case_files
    FROM registry_by_area
    JOIN area_mapping USING (area_id)
    WHERE edition = DATE '2025-12-31'
    GROUP BY district_id
)
SELECT
    row_number() OVER (ORDER BY c DESC NULLS LAST, district_id)::INTEGER AS position,
    district_id,
    district_label,
    c AS rent_per_m2,
    CASE WHEN a > 0 AND b >= 0 THEN (sqrt(b / a) - 1) * 100 END AS growth_before_pct,
    CASE WHEN b > 0 AND c >= 0 THEN (sqrt(c / b) - 1) * 100 END AS growth_after_pct,
    coalesce(total, 0) AS listings,
    coalesce(100.0 * seasonal / total, 0) AS seasonal_pct,
    coalesce(100.0 * irregular / total, 0) AS irregular_pct,
    coalesce(case_files, 0) AS case_files,
    later.dwellings,
    later.stock_pct,
    (later.dwellings / nullif(earlier.dwellings, 0) - 1) * 100 AS dwellings_change_pct
FROM (SELECT DISTINCT district_id, district_label FROM area_mapping)
LEFT JOIN rents USING (district_id)
LEFT JOIN supply USING (district_id)
LEFT JOIN registered USING (district_id)
LEFT JOIN (FROM dwellings_by_district WHERE period = DATE '2025-11-01') later USING (district_id)
LEFT JOIN (FROM dwellings_by_district WHERE period = DATE '2020-08-01') earlier USING (district_id)
