-- uses: registry_licences
SELECT
    table_name, column_name, edition, if(amount < low, 'below', 'above') AS side,
    count(*) AS row_count, min(amount) AS least_value, max(amount) AS greatest_value
FROM (
    SELECT 'stage_registry', 'longitude', edition, longitude, 2.0, 2.3 FROM stage_registry
    UNION ALL
    SELECT 'stage_registry', 'latitude', edition, latitude, 41.3, 41.5 FROM stage_registry
    UNION ALL
    SELECT 'registry_licences', 'licence_number', edition, licence_number, 1, NULL
    FROM registry_licences
) t (table_name, column_name, edition, amount, low, high)
WHERE amount < low OR amount > high
GROUP BY ALL
