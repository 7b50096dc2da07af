-- uses: stage_registry
WITH editions AS (
    SELECT edition, lag(edition) OVER (ORDER BY edition) AS previous
    FROM (SELECT DISTINCT edition FROM stage_registry)
), seen AS (
    SELECT
        *,
        lag(edition) OVER w AS last_seen,
        lead(edition) OVER w AS next_seen,
        split_part(case_file, '-', 2) AS filed
    FROM (SELECT DISTINCT case_file, edition FROM stage_registry)
    WINDOW w AS (PARTITION BY case_file ORDER BY edition)
)
SELECT
    e.edition,
    count(*) AS case_files,
    if(previous IS NULL, NULL, count(*) FILTER (last_seen IS NULL)) AS first_entries,
    if(previous IS NULL, NULL, count(*) FILTER (last_seen < previous)) AS returned,
    if(previous IS NULL, NULL, (
        SELECT count(*)
        FROM seen gone
        WHERE gone.edition = e.previous AND gone.next_seen IS DISTINCT FROM e.edition
    )) AS exits,
    if(previous IS NULL, NULL, count(*) FILTER (
        last_seen IS NULL AND regexp_full_match(filed, '[0-9]{4}')
        AND TRY_CAST(filed AS INTEGER) <= year(e.edition) - 2
    )) AS old_filings
FROM editions e
JOIN seen USING (edition)
GROUP BY e.edition, e.previous
