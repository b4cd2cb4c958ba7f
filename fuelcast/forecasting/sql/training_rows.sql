-- uses: daily_features
SELECT
    effective_date, country_code, fuel_type, brand, geohash, avg_price, moving_avg_7d, moving_avg_30d,
    volatility_7d, lag_1d_price, stations_count, day_of_week, is_weekend, target_next_day_price
FROM daily_features
WHERE lag_1d_price IS NOT NULL AND target_next_day_price IS NOT NULL
