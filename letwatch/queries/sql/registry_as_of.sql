-- uses: stage_listings, stage_registry
SELECT
    snapshot_date,
    (
        SELECT max(edition)
        FROM stage_registry
        WHERE licence_number IS NOT NULL AND edition <= snapshot_date
    ) AS edition
FROM (SELECT DISTINCT snapshot_date FROM stage_listings)
