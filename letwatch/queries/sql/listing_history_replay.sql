-- uses: current_listings
SELECT
    listing_id,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS valid_to,
    listing_id || '@' || snapshot_date AS version_id,
    neighbourhood, price, room_type, availability_365
FROM (
    SELECT *
    FROM current_listings
    WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER w = 1
        OR price IS DISTINCT FROM lag(price) OVER w
        OR room_type IS DISTINCT FROM lag(room_type) OVER w
        OR availability_365 IS DISTINCT FROM lag(availability_365) OVER w
)
