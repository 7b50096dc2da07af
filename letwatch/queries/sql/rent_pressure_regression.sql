-- uses: tourist_pressure_ranking
SELECT
    quarter_start,
    count(*) AS areas,
    CASE WHEN count(DISTINCT entire_homes) > 1
        THEN covar_pop(entire_homes, rent_per_m2) / var_pop(entire_homes)
    END AS slope,
    avg(rent_per_m2) - slope * avg(entire_homes) AS intercept,
    CASE WHEN count(DISTINCT rent_per_m2) > 1
        THEN slope * slope * var_pop(entire_homes) / var_pop(rent_per_m2)
    END AS r_squared
FROM tourist_pressure_ranking
GROUP BY quarter_start
