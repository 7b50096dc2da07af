-- uses: current_listings, snapshot_sequence
WITH ids AS (SELECT snapshot_date, list(listing_id) AS ids FROM current_listings GROUP BY ALL)
SELECT
    s.snapshot_date,
    len(this.ids) AS listings,
    len(list_distinct(this.ids || earlier.ids)) - len(earlier.ids) AS entries,
    CASE WHEN previous_date IS NOT NULL
        THEN len(list_distinct(this.ids || earlier.ids)) - len(this.ids)
    END AS exits
FROM snapshot_sequence s
JOIN ids this USING (snapshot_date)
LEFT JOIN ids earlier ON earlier.snapshot_date = s.previous_date
