-- uses: rent_by_area_quarter, rent_by_district_quarter
SELECT 'area' AS layer, area_code AS code, area_label AS zone_label, rent_per_m2, rent_monthly
FROM rent_by_area_quarter JOIN area_mapping USING (area_id)
WHERE quarter_start = DATE '2026-01-01'
UNION
SELECT 'district', district_code, district_label, rent_per_m2, rent_monthly
FROM rent_by_district_quarter JOIN area_mapping USING (district_id)
WHERE quarter_start = DATE '2026-01-01'
