SELECT
    n_expedient AS case_file,
    snapshot_date AS edition,
    numero_registre_generalitat AS licence_text,
    CASE WHEN regexp_full_match(licence_text, 'HUTB-?[0-9]+')
        THEN TRY_CAST(ltrim(licence_text, 'HUTB-') AS UINTEGER)::BIGINT END AS licence_number,
    CASE WHEN regexp_full_match(codi_barri, '[0-9]+') THEN TRY_CAST(codi_barri AS UTINYINT)::INTEGER END AS area_code,
    nullif(nom_barri, '') AS area_name,
    CASE WHEN regexp_full_match(numero_places, '[0-9]+')
        THEN TRY_CAST(numero_places AS USMALLINT)::INTEGER END AS places,
    CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(y AS DOUBLE)) THEN TRY_CAST(y AS DOUBLE) END AS latitude,
    loaded_at
FROM (
    SELECT *, replace(longitud_x, ',', '.') AS x, replace(latitud_y, ',', '.') AS y
    FROM licence_registry
)
WHERE n_expedient <> ''
