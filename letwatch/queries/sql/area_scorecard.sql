-- uses: licence_categories, rent_by_area_quarter
SELECT
    s.area_id,
    coalesce(area_label, '') AS area_label,
    rent_per_m2, listings, seasonal_pct, irregular_pct,
    coalesce(numbers, 0) AS registered_licences,
    listings / numbers AS listings_per_licence
FROM (
    SELECT
        area_id,
        count(*) AS listings,
        100.0 * count(*) FILTER (category = 'seasonal') / count(*) AS seasonal_pct,
        100.0 * count(*) FILTER (irregular) / count(*) AS irregular_pct
    FROM licence_categories
    WHERE snapshot_date = DATE '2026-03-21'
    GROUP BY area_id
    HAVING count(*) >= 30
) s
LEFT JOIN area_mapping USING (area_id)
LEFT JOIN (
    SELECT area_id, count(*) AS numbers
    FROM registry_licences
    WHERE edition = DATE '2025-12-31'
    GROUP BY area_id
) USING (area_id)
LEFT JOIN rent_by_area_quarter r ON r.area_id = s.area_id AND quarter_start = DATE '2026-01-01'
