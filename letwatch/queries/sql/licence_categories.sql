-- uses: listing_licence_checks
SELECT
    listing_id,
    snapshot_date,
    area_id,
    CASE
        WHEN in_registry AND same_area THEN 'valid'
        WHEN licence_number IS NULL AND regexp_matches(
            licence, 'Regional registration number<br />(HB|HS|H|ATB|AJ|LLB|PB)-?[0-9]'
        ) THEN 'valid'
        WHEN licence_number = 0 OR licence_number > 79999 THEN 'nonexistent'
        WHEN licence_number IS NULL AND minimum_nights >= 31 THEN 'seasonal'
        WHEN licence_number IS NOT NULL THEN 'unregistered'
        ELSE 'unlicensed'
    END AS category,
    category NOT IN ('valid', 'seasonal') AS irregular
FROM listing_licence_checks
