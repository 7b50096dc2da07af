SELECT
    codigo AS census_district,
    mun AS municipality,
    snapshot_date AS period,
    CASE WHEN regexp_full_match(vivienda_turistica, '[0-9]+')
        THEN TRY_CAST(vivienda_turistica AS UINTEGER)::BIGINT END AS dwellings,
    CASE WHEN regexp_full_match(plazas, '[0-9]+') THEN TRY_CAST(plazas AS UINTEGER)::BIGINT END AS places,
    CASE WHEN regexp_full_match(pct, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(pct AS DOUBLE)) THEN TRY_CAST(pct AS DOUBLE) END AS stock_pct,
    loaded_at
FROM (SELECT *, porcentaje_vivienda_turistica AS pct FROM tourist_dwellings)
