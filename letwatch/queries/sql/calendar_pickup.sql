-- uses: stage_calendar, licence_categories
WITH nights AS (
    SELECT *
    FROM stage_calendar
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, calendar_date, snapshot_date ORDER BY loaded_at DESC
    ) = 1
), dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM stage_calendar)
)
SELECT
    later.snapshot_date,
    coalesce(c.area_id, '') AS area_id,
    coalesce(c.category, '') AS category,
    count(DISTINCT later.listing_id) AS listings,
    count(DISTINCT later.listing_id) FILTER (earlier.is_available AND NOT later.is_available)
        AS listings_taken,
    count(*) AS compared_nights,
    count(*) FILTER (earlier.is_available) AS free_before,
    count(*) FILTER (earlier.is_available AND NOT later.is_available) AS taken_nights,
    count(*) FILTER (later.is_available AND NOT earlier.is_available) AS released_nights,
    taken_nights / nullif(free_before, 0) AS pickup_share
FROM nights later
JOIN dates d ON d.snapshot_date = later.snapshot_date
JOIN nights earlier
    ON earlier.snapshot_date = d.previous_date
    AND earlier.listing_id = later.listing_id
    AND earlier.calendar_date = later.calendar_date
LEFT JOIN licence_categories c
    ON c.listing_id = later.listing_id AND c.snapshot_date = later.snapshot_date
WHERE later.calendar_date >= later.snapshot_date
    AND later.is_available IS NOT NULL
    AND earlier.is_available IS NOT NULL
GROUP BY 1, 2, 3
