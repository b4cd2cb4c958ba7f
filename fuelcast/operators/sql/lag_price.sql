-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, lag_1d_price
FROM daily_features
