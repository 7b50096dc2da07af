-- uses: listing_licence_checks
SELECT listing_id, licence_number, host_id, area_id, accommodates, registered_places,
    accommodates - registered_places AS excess_guests
FROM listing_licence_checks
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_licence_checks)
    AND registered_places > 0
    AND accommodates > registered_places
