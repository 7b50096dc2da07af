-- uses: registry_located
SELECT
    area_id,
    edition,
    count(DISTINCT case_file) AS case_files,
    count(DISTINCT licence_number) AS licences,
    sum(places)::BIGINT AS places
FROM registry_located
WHERE area_id IS NOT NULL
GROUP BY ALL
