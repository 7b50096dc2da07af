-- uses: rent_growth
SELECT row_number() OVER (ORDER BY rent_per_m2 DESC, area_id)::INTEGER AS position, * EXCLUDE (scope)
FROM rent_growth
WHERE scope = 'area'
QUALIFY position <= 10
