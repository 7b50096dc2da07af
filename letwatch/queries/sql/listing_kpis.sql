-- uses: listing_facts
SELECT
    area_id,
    date_trunc('quarter', snapshot_date)::DATE AS quarter_start,
    count(DISTINCT listing_id) AS active_listings,
    count(*) FILTER (room_type = 'Entire home/apt') / count(*) AS entire_home_share,
    sum(price)::DOUBLE / count(price) AS mean_price
FROM listing_facts
GROUP BY ALL
