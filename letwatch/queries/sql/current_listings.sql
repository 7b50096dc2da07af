-- uses: stage_listings
SELECT *
FROM stage_listings
QUALIFY row_number() OVER (PARTITION BY listing_id, snapshot_date ORDER BY loaded_at DESC) = 1
