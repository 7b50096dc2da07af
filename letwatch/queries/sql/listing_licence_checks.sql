-- uses: declared_licences, registry_as_of, registry_licences
SELECT
    listing_id, snapshot_date, f.area_id, host_id, room_type, accommodates, minimum_nights,
    licence, licence_type, d.licence_number, a.edition,
    CASE WHEN d.licence_number IS NOT NULL THEN r.licence_number IS NOT NULL END AS in_registry,
    f.area_id = r.area_id AS same_area,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(r.latitude - f.latitude) / 2), 2)
        + cos(radians(f.latitude)) * cos(radians(r.latitude))
        * pow(sin(radians(r.longitude - f.longitude) / 2), 2)
    )) AS distance_m,
    r.places AS registered_places,
    sharing_listings,
    sharing_hosts
FROM listing_facts f
JOIN declared_licences d USING (listing_id, snapshot_date)
JOIN registry_as_of a USING (snapshot_date)
LEFT JOIN registry_licences r ON r.edition = a.edition AND r.licence_number = d.licence_number
