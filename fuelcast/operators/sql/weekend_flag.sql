-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, is_weekend
FROM daily_features
