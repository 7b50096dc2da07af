-- uses: registry_as_of, registry_licences
SELECT DISTINCT
    listing_id, snapshot_date, loaded_at, l.area_id, licence_number, edition,
    CASE
        WHEN licence_number IS NULL THEN 'unlicensed'
        WHEN licence_number = 0 OR licence_number > 79999 THEN 'nonexistent'
        ELSE 'unregistered'
    END AS category
FROM (
    SELECT
        stage_listings.*,
        coalesce(area_id, '') AS area_id,
        TRY_CAST(regexp_extract(licence, 'HUTB-?([0-9]+)', 1) AS UINTEGER)::BIGINT AS licence_number
    FROM stage_listings
    LEFT JOIN area_mapping USING (neighbourhood)
) l
JOIN registry_as_of USING (snapshot_date)
LEFT JOIN registry_licences r USING (edition, licence_number)
WHERE CASE
    WHEN licence_number IS NOT NULL THEN l.area_id = r.area_id
    ELSE minimum_nights >= 31 OR regexp_matches(
        licence, 'Regional registration number<br />(HB|HS|H|ATB|AJ|LLB|PB)-?[0-9]'
    )
END IS NOT TRUE
