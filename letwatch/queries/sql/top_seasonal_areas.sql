-- uses: area_scorecard
SELECT row_number() OVER (ORDER BY seasonal_pct DESC, area_id)::INTEGER AS position, *
FROM area_scorecard
QUALIFY position <= 10
