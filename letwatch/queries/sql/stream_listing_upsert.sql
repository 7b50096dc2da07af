-- uses: stage_listings
SELECT
    listing_id,
    min(snapshot_date) OVER (PARTITION BY listing_id) AS first_seen,
    snapshot_date AS last_seen,
    host_id, neighbourhood, room_type, price, minimum_nights, availability_365, licence
FROM stage_listings
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date DESC, loaded_at DESC) = 1
