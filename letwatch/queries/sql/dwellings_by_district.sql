-- uses: stage_dwellings
SELECT
    district_id, period,
    max(dwellings) AS dwellings, max(places) AS places, max(stock_pct) AS stock_pct
FROM stage_dwellings
JOIN area_mapping ON substr(census_district, 6, 2) = printf('%02d', district_code)
WHERE municipality = '08019'
GROUP BY ALL
