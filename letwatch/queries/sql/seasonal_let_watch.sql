-- uses: licence_categories, snapshot_sequence
SELECT
    c.area_id,
    c.snapshot_date,
    count(*) AS listings,
    count(*) FILTER (c.category = 'seasonal') AS seasonal,
    100.0 * seasonal / listings AS seasonal_pct,
    count(*) FILTER (c.category = 'seasonal' AND licence_type = 'registro_nacional_no_turistico')
        AS seasonal_national,
    CASE WHEN previous_date IS NOT NULL
        THEN count(*) FILTER (c.category = 'seasonal' AND p.category = 'unlicensed')
    END AS moved_in,
    CASE WHEN previous_date IS NOT NULL
        THEN count(*) FILTER (c.category = 'unlicensed' AND p.category = 'seasonal')
    END AS moved_out
FROM licence_categories c
JOIN declared_licences USING (listing_id, snapshot_date)
JOIN snapshot_sequence USING (snapshot_date)
LEFT JOIN licence_categories p ON p.listing_id = c.listing_id AND p.snapshot_date = previous_date
GROUP BY c.area_id, c.snapshot_date, previous_date
