-- uses: stage_listings
SELECT
    snapshot_date,
    count(*) AS total_rows,
    count(neighbourhood) - count(area_id) AS unmapped_rows,
    unmapped_rows / total_rows AS unmapped_share,
    100 * unmapped_rows <= total_rows AS passed
FROM stage_listings
LEFT JOIN area_mapping USING (neighbourhood)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stage_listings)
GROUP BY snapshot_date
