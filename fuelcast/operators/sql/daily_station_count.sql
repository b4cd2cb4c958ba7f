-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, stations_count
FROM daily_features
