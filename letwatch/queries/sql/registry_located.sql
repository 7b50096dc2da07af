-- uses: area_name_matches
SELECT
    case_file, edition, coalesce(m.area_id, n.area_id) AS area_id,
    licence_text, licence_number, places, longitude, latitude
FROM stage_registry
LEFT JOIN area_mapping m USING (area_code)
LEFT JOIN area_name_matches n USING (area_name)
