-- uses: daily_features
SELECT
    effective_date, country_code, fuel_type, brand, geohash, avg_price,
    ln(avg_price / lag_1d_price) AS log_return,
    list_reduce(list(avg_price) OVER series, lambda s, p: 0.25 * p + 0.75 * s) AS smoothed_price,
    sqrt(list_reduce(list(log_return ** 2) OVER series, lambda s, v: coalesce(0.06 * v + 0.94 * s, v)))
        AS smoothed_volatility
FROM daily_features
WINDOW series AS (PARTITION BY country_code, fuel_type, brand, geohash ORDER BY effective_date)
