-- What the series are clustered by.
-- uses: daily_features
SELECT
    country_code, fuel_type, brand, geohash,
    avg(avg_price / market_price) AS relative_price,
    stddev_pop(avg_price / lag_1d_price - 1) AS change_stddev,
    avg((abs(avg_price / lag_1d_price - 1) > 1e-6)::INT) AS move_share
FROM (
    SELECT *, avg(avg_price) OVER (PARTITION BY effective_date, country_code, fuel_type) AS market_price
    FROM daily_features
)
GROUP BY ALL
HAVING count(*) >= 10
