-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, day_of_week
FROM daily_features
