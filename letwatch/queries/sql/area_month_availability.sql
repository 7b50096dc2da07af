-- uses: stage_calendar, listing_facts
SELECT
    snapshot_date,
    coalesce(f.area_id, '') AS area_id,
    date_trunc('month', calendar_date)::DATE AS month_start,
    count(DISTINCT listing_id) AS listings,
    count(is_available) AS known_nights,
    count(*) FILTER (is_available) AS free_nights,
    free_nights / nullif(known_nights, 0) AS free_share
FROM (
    SELECT *
    FROM stage_calendar
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, calendar_date, snapshot_date ORDER BY loaded_at DESC
    ) = 1
)
LEFT JOIN listing_facts f USING (listing_id, snapshot_date)
GROUP BY 1, 2, 3
