-- uses: current_listings, dim_property_type
SELECT
    l.listing_id, l.snapshot_date, coalesce(m.area_id, '') AS area_id, p.property_type_id,
    l.neighbourhood, listing_name, l.room_type, host_id, host_since, latitude, longitude,
    accommodates, bedrooms, beds, price, minimum_nights, maximum_nights, availability_30,
    availability_60, availability_90, availability_365, number_of_reviews, first_review,
    last_review, review_scores_rating, instant_bookable, licence
FROM current_listings l
LEFT JOIN area_mapping m ON m.neighbourhood = l.neighbourhood
JOIN dim_property_type p
    ON p.property_type = coalesce(l.property_type, '') AND p.room_type = coalesce(l.room_type, '')
