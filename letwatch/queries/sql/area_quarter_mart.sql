-- uses: listing_kpis, rent_by_area_quarter
SELECT
    *,
    active_listings - coalesce(lag(active_listings) OVER w, 0) AS active_listings_change,
    entire_home_share - coalesce(lag(entire_home_share) OVER w, 0) AS entire_home_share_change,
    mean_price - lag(mean_price) OVER w AS mean_price_change,
    rent_monthly - lag(rent_monthly) OVER w AS rent_monthly_change,
    rent_per_m2 - lag(rent_per_m2) OVER w AS rent_per_m2_change
FROM (
    SELECT
        area_id,
        quarter_start,
        coalesce(active_listings, 0) AS active_listings,
        coalesce(entire_home_share, 0) AS entire_home_share,
        mean_price, rent_monthly, rent_per_m2
    FROM listing_kpis
    FULL JOIN rent_by_area_quarter USING (area_id, quarter_start)
)
WINDOW w AS (PARTITION BY area_id ORDER BY quarter_start)
