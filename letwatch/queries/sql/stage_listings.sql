SELECT
    TRY_CAST(id AS BIGINT) AS listing_id,
    CASE WHEN regexp_full_match(host_id, '[0-9]+') THEN TRY_CAST(host_id AS BIGINT) END AS host_id,
    listing_name,
    CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND host_since >= '0001'
        THEN TRY_CAST(host_since AS DATE) END AS host_since,
    neighbourhood_cleansed AS neighbourhood,
    neighbourhood_group_cleansed AS neighbourhood_group,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(latitude AS DOUBLE)) THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(longitude AS DOUBLE)) THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
    property_type,
    room_type,
    CASE WHEN regexp_full_match(accommodates, '[+-]?[0-9]+')
        THEN TRY_CAST(accommodates AS INTEGER) END AS accommodates,
    CASE WHEN regexp_full_match(bedrooms, '[+-]?[0-9]+')
        THEN TRY_CAST(bedrooms AS INTEGER) END AS bedrooms,
    CASE WHEN regexp_full_match(beds, '[+-]?[0-9]+')
        THEN TRY_CAST(beds AS INTEGER) END AS beds,
    CASE WHEN regexp_full_match(price, '(?s).*[0-9].*') THEN TRY_CAST(
        regexp_replace(regexp_replace(price, '[^0-9.]', '', 'g'), '(\.[0-9]{2})[0-9]+$', '\1')
        AS DECIMAL(18, 2)
    ) END AS price,
    CASE WHEN regexp_full_match(minimum_nights, '[+-]?[0-9]+')
        THEN TRY_CAST(minimum_nights AS INTEGER) END AS minimum_nights,
    CASE WHEN regexp_full_match(maximum_nights, '[+-]?[0-9]+')
        THEN TRY_CAST(maximum_nights AS INTEGER) END AS maximum_nights,
    CASE WHEN regexp_full_match(availability_30, '[+-]?[0-9]+')
        THEN TRY_CAST(availability_30 AS INTEGER) END AS availability_30,
    CASE WHEN regexp_full_match(availability_60, '[+-]?[0-9]+')
        THEN TRY_CAST(availability_60 AS INTEGER) END AS availability_60,
    CASE WHEN regexp_full_match(availability_90, '[+-]?[0-9]+')
        THEN TRY_CAST(availability_90 AS INTEGER) END AS availability_90,
    CASE WHEN regexp_full_match(availability_365, '[+-]?[0-9]+')
        THEN TRY_CAST(availability_365 AS INTEGER) END AS availability_365,
    CASE WHEN regexp_full_match(number_of_reviews, '[+-]?[0-9]+')
        THEN TRY_CAST(number_of_reviews AS INTEGER) END AS number_of_reviews,
    CASE WHEN regexp_full_match(first_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND first_review >= '0001'
        THEN TRY_CAST(first_review AS DATE) END AS first_review,
    CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND last_review >= '0001'
        THEN TRY_CAST(last_review AS DATE) END AS last_review,
    CASE WHEN regexp_full_match(review_scores_rating, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(review_scores_rating AS DOUBLE))
        THEN TRY_CAST(review_scores_rating AS DOUBLE) END AS review_scores_rating,
    instant_bookable = 't' AS instant_bookable,
    license AS licence,
    snapshot_date,
    loaded_at
FROM listings
WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
