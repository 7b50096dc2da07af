-- uses: registry_located
SELECT
    edition,
    licence_number,
    first(licence_text ORDER BY licence_text IS NULL, case_file, licence_text) AS licence_text,
    first(area_id ORDER BY area_id IS NULL, case_file, area_id) AS area_id,
    first(places ORDER BY places IS NULL, case_file, places) AS places,
    first(longitude ORDER BY longitude IS NULL, case_file, longitude) AS longitude,
    first(latitude ORDER BY latitude IS NULL, case_file, latitude) AS latitude,
    count(*) AS case_file_rows
FROM registry_located
WHERE licence_number IS NOT NULL
GROUP BY edition, licence_number
