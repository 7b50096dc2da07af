-- uses: area_scorecard
WITH measures AS (
    SELECT unnest([
        'listings', 'seasonal_pct', 'irregular_pct', 'registered_licences', 'listings_per_licence'
    ]) AS measure
), ranks AS (
    SELECT
        measure,
        rank() OVER (PARTITION BY measure ORDER BY rent_per_m2)
            + (count(*) OVER (PARTITION BY measure, rent_per_m2) - 1) / 2 AS x,
        rank() OVER (PARTITION BY measure ORDER BY amount)
            + (count(*) OVER (PARTITION BY measure, amount) - 1) / 2 AS y
    FROM area_scorecard UNPIVOT (
        amount FOR measure
        IN (listings, seasonal_pct, irregular_pct, registered_licences, listings_per_licence)
    )
    WHERE rent_per_m2 IS NOT NULL
)
SELECT
    measure,
    count(x) AS areas,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 2) END AS rho
FROM measures
LEFT JOIN ranks USING (measure)
GROUP BY measure
