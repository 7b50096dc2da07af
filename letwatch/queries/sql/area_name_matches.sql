-- uses: stage_registry
-- DuckDB has no compatibility decomposition; stripping accents agrees with it but for ligatures.
SELECT n.area_name, min(m.area_id) AS area_id, count(m.area_id) AS candidates, n.registry_rows
FROM (
    SELECT area_name, count(*) AS registry_rows
    FROM stage_registry
    WHERE area_name IS NOT NULL
    GROUP BY ALL
) n
LEFT JOIN area_mapping m ON regexp_full_match(
    lower(regexp_replace(strip_accents(m.official_name), '[^A-Za-z]', '', 'g')),
    replace(lower(regexp_replace(strip_accents(n.area_name), '[^A-Za-z.?]', '', 'g')), '?', '.')
)
GROUP BY n.area_name, n.registry_rows
