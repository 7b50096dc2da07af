SELECT area_id, area_label, neighbourhood, district_id, district_label, 'Barcelona' AS city
FROM area_mapping
