-- uses: listing_history_replay
SELECT
    listing_id,
    valid_from AS changed_at,
    lag(price) OVER (PARTITION BY listing_id ORDER BY valid_from) AS previous_price,
    price AS new_price
FROM listing_history_replay
WHERE price IS NOT NULL
QUALIFY previous_price <> new_price
