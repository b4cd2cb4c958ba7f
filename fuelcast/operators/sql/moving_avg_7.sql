-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, moving_avg_7d
FROM daily_features
