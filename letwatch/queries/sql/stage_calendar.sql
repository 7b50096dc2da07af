SELECT
    TRY_CAST(c.listing_id AS BIGINT) AS listing_id,
    TRY_CAST(c.calendar_date AS DATE) AS calendar_date,
    available = 't' AS is_available,
    CASE WHEN regexp_full_match(minimum_nights, '[+-]?[0-9]+')
        THEN TRY_CAST(minimum_nights AS INTEGER) END AS minimum_nights,
    CASE WHEN regexp_full_match(maximum_nights, '[+-]?[0-9]+')
        THEN TRY_CAST(maximum_nights AS INTEGER) END AS maximum_nights,
    snapshot_date,
    loaded_at
FROM listing_calendar c
WHERE regexp_full_match(c.listing_id, '[0-9]+') AND TRY_CAST(c.listing_id AS BIGINT) IS NOT NULL
    AND regexp_full_match(c.calendar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND c.calendar_date >= '0001'
    AND TRY_CAST(c.calendar_date AS DATE) IS NOT NULL
