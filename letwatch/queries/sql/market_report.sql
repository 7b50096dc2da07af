-- uses: host_concentration, listing_churn, category_mix, category_transitions, shared_licence_patterns, registry_trend, macro_series_index, series_endpoints, rent_growth, top_rent_areas, area_scorecard, rent_rank_correlation, top_seasonal_areas, district_scorecard
SELECT 'host_concentration' AS section, count(*) AS row_count FROM host_concentration
UNION ALL SELECT 'listing_churn', count(*) FROM listing_churn
UNION ALL SELECT 'category_mix', count(*) FROM category_mix
UNION ALL SELECT 'category_transitions', count(*) FROM category_transitions
UNION ALL SELECT 'shared_licence_patterns', count(*) FROM shared_licence_patterns
UNION ALL SELECT 'registry_trend', count(*) FROM registry_trend
UNION ALL SELECT 'macro_series_index', count(*) FROM macro_series_index
UNION ALL SELECT 'series_endpoints', count(*) FROM series_endpoints
UNION ALL SELECT 'rent_growth', count(*) FROM rent_growth
UNION ALL SELECT 'top_rent_areas', count(*) FROM top_rent_areas
UNION ALL SELECT 'area_scorecard', count(*) FROM area_scorecard
UNION ALL SELECT 'rent_rank_correlation', count(*) FROM rent_rank_correlation
UNION ALL SELECT 'top_seasonal_areas', count(*) FROM top_seasonal_areas
UNION ALL SELECT 'district_scorecard', count(*) FROM district_scorecard
