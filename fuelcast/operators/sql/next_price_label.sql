-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, target_next_day_price
FROM daily_features
