-- uses: listing_facts
SELECT
    *,
    TRY_CAST(regexp_extract(licence, 'HUTB-?([0-9]+)', 1) AS UINTEGER)::BIGINT AS licence_number,
    CASE
        WHEN licence_number IS NOT NULL THEN 'hutb'
        WHEN contains(licence, 'ESFCTU') THEN 'registro_nacional_turistico'
        WHEN contains(licence, 'ESFCNT') THEN 'registro_nacional_no_turistico'
        WHEN licence ILIKE '%exempt%' THEN 'exempt'
        WHEN coalesce(licence, '') = '' THEN 'sin_licencia'
        ELSE 'otra'
    END AS licence_type
FROM listing_facts
