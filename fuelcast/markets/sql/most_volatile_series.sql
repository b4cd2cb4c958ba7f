-- uses: daily_features
WITH months AS (
    SELECT date_trunc('month', effective_date)::DATE AS month_start, country_code, fuel_type, brand, geohash,
        count(*) AS change_count,
        stddev_pop(avg_price / lag_1d_price - 1) AS change_stddev,
        max(abs(avg_price / lag_1d_price - 1)) AS largest_move
    FROM daily_features
    WHERE lag_1d_price IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT month_start, country_code, fuel_type, (row_number() OVER (
    PARTITION BY month_start, country_code, fuel_type ORDER BY round(change_stddev, 7) DESC, brand, geohash
))::INT AS volatility_rank, brand, geohash, change_count, change_stddev, largest_move
FROM months
QUALIFY volatility_rank <= 10
