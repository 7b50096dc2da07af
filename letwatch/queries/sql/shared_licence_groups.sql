-- uses: listing_declarations
SELECT
    licence_number,
    count(*) AS listings,
    count(DISTINCT host_id) AS hosts,
    count(*) FILTER (room_type = 'Entire home/apt') AS entire_homes,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(max(latitude) - min(latitude)) / 2), 2)
        + cos(radians(min(latitude))) * cos(radians(max(latitude)))
        * pow(sin(radians(max(longitude) - min(longitude)) / 2), 2)
    )) AS spread_m,
    CASE
        WHEN licence_number = 0 OR licence_number > 79999 THEN 'nonexistent'
        WHEN hosts > 1 AND spread_m > 1000 THEN 'copied'
        WHEN hosts = 1 AND spread_m <= 350 AND entire_homes >= 2 THEN 'several_flats'
        WHEN hosts > 1 AND spread_m <= 350 THEN 'possible_duplicate'
        WHEN entire_homes <= 1 THEN 'rooms_of_one_flat'
        ELSE 'other'
    END AS pattern
FROM listing_declarations
WHERE licence_number IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM listing_facts)
GROUP BY licence_number
HAVING count(*) > 1
