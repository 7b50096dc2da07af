-- uses: listing_licence_checks
SELECT
    snapshot_date,
    reason,
    count(*) AS listings,
    count(DISTINCT licence_number) AS licence_numbers,
    count(DISTINCT host_id) AS hosts
FROM (
    SELECT
        *,
        CASE
            WHEN licence_number = 0 OR licence_number > 79999 THEN 'impossible'
            WHEN EXISTS (
                FROM registry_licences r
                WHERE r.licence_number = c.licence_number AND r.edition < c.edition
            ) THEN 'revoked'
            ELSE 'not_registered'
        END AS reason
    FROM listing_licence_checks c
    WHERE NOT in_registry
)
GROUP BY ALL
