-- uses: shared_licence_groups
SELECT
    list_position(
        ['nonexistent', 'copied', 'several_flats', 'possible_duplicate', 'rooms_of_one_flat', 'other'],
        pattern
    ) AS pattern_no,
    pattern,
    count(*) AS licences,
    sum(listings)::BIGINT AS listings
FROM shared_licence_groups
GROUP BY pattern
