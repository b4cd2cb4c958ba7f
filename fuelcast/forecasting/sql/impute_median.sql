-- uses: feature_fill_values
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    coalesce(avg_price, fills['avg_price']) AS filled_avg_price,
    coalesce(moving_avg_7d, fills['moving_avg_7d']) AS filled_moving_avg_7d,
    coalesce(moving_avg_30d, fills['moving_avg_30d']) AS filled_moving_avg_30d,
    coalesce(volatility_7d, fills['volatility_7d']) AS filled_volatility_7d,
    coalesce(lag_1d_price, fills['lag_1d_price']) AS filled_lag_1d_price,
    coalesce(stations_count, fills['stations_count']) AS filled_stations_count,
    coalesce(day_of_week, fills['day_of_week']) AS filled_day_of_week,
    coalesce(is_weekend, fills['is_weekend']) AS filled_is_weekend
FROM (SELECT *, (SELECT map(list(feature), list(fill_number)) FROM feature_fill_values) AS fills FROM daily_features)
