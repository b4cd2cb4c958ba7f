-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, avg_price
FROM daily_features
