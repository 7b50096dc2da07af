-- uses: stage_listings
SELECT
    ('0x' || left(md5(length(property_type) || ':' || property_type || room_type), 15))::BIGINT
        AS property_type_id,
    property_type,
    room_type
FROM (
    SELECT DISTINCT coalesce(property_type, '') AS property_type, coalesce(room_type, '') AS room_type
    FROM stage_listings
)
