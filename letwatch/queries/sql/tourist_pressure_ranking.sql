-- uses: listing_facts, rent_by_area_quarter
SELECT
    r.area_id,
    r.quarter_start,
    entire_homes,
    r.rent_per_m2,
    (r.rent_per_m2 / nullif(earlier.rent_per_m2, 0) - 1) * 100 AS rent_yoy_pct,
    rank() OVER (PARTITION BY r.quarter_start ORDER BY entire_homes DESC)::INTEGER AS supply_rank,
    rank() OVER (PARTITION BY r.quarter_start ORDER BY r.rent_per_m2 DESC)::INTEGER AS rent_rank
FROM rent_by_area_quarter r
JOIN (
    SELECT
        area_id,
        date_trunc('quarter', snapshot_date)::DATE AS quarter_start,
        count(DISTINCT listing_id) FILTER (room_type = 'Entire home/apt') AS entire_homes
    FROM listing_facts
    GROUP BY ALL
) USING (area_id, quarter_start)
LEFT JOIN rent_by_area_quarter earlier
    ON earlier.area_id = r.area_id AND earlier.quarter_start = r.quarter_start - INTERVAL 1 YEAR
WHERE r.rent_per_m2 IS NOT NULL
