-- uses: registry_by_area
SELECT edition, sum(case_files)::BIGINT AS case_files, sum(places)::BIGINT AS places
FROM registry_by_area
GROUP BY ALL
