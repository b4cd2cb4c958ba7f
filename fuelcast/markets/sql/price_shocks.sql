-- uses: daily_features
WITH tested AS (
    SELECT effective_date, country_code, fuel_type, brand, geohash, avg_price,
        lag(moving_avg_7d) OVER series AS expected_price,
        lag(volatility_7d) OVER series AS prior_volatility
    FROM daily_features
    WINDOW series AS (PARTITION BY country_code, fuel_type, brand, geohash ORDER BY effective_date)
    QUALIFY row_number() OVER series > 7
), judged AS (
    SELECT *, CASE WHEN abs(avg_price - expected_price) > greatest(3 * prior_volatility, 0.02 * expected_price) + 1e-6
        THEN if(avg_price > expected_price, 'up', 'down')
    END AS direction
    FROM tested
)
SELECT *, count(*) OVER (PARTITION BY effective_date, country_code, fuel_type, direction)
    / count(*) OVER (PARTITION BY effective_date, country_code, fuel_type) AS shock_share
FROM judged
QUALIFY direction IS NOT NULL
