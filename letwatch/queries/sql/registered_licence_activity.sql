-- uses: registry_as_of, registry_licences, listing_licence_checks
SELECT
    r.licence_number, r.edition, r.area_id, r.places,
    count(*) FILTER (c.snapshot_date = newest.snapshot_date) AS listings,
    max(c.snapshot_date) AS last_declared,
    CASE
        WHEN bool_or(c.snapshot_date = newest.snapshot_date AND c.same_area) THEN 'advertised'
        WHEN bool_or(c.snapshot_date = newest.snapshot_date) THEN 'unconfirmed'
        WHEN count(c.listing_id) > 0 THEN 'withdrawn'
        ELSE 'never_declared'
    END AS status
FROM (SELECT * FROM registry_as_of ORDER BY snapshot_date DESC LIMIT 1) newest
JOIN registry_licences r ON r.edition = newest.edition
LEFT JOIN listing_licence_checks c ON c.licence_number = r.licence_number
GROUP BY 1, 2, 3, 4
