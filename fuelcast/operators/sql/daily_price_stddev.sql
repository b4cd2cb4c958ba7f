-- uses: daily_features
SELECT effective_date, country_code, fuel_type, brand, geohash, station_price_stddev
FROM daily_features
