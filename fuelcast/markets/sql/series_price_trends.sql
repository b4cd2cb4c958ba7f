-- uses: daily_features
WITH elapsed AS (
    SELECT *, effective_date - min(effective_date) OVER (PARTITION BY country_code, fuel_type, brand, geohash) AS t
    FROM daily_features
), fitted AS (
    SELECT *,
        if(count(*) OVER series >= 3, regr_slope(avg_price, t) OVER series, NULL) AS slope,
        if(count(*) OVER series >= 3, regr_intercept(avg_price, t) OVER series, NULL) AS intercept
    FROM elapsed
    WINDOW series AS (PARTITION BY country_code, fuel_type, brand, geohash)
)
SELECT
    country_code, fuel_type, brand, geohash,
    count(*) AS observed_days, min(effective_date) AS first_date, max(effective_date) AS last_date,
    max(slope) AS slope_per_day,
    max(intercept) AS start_price,
    sqrt(avg((avg_price - intercept - slope * t) ** 2)) AS residual_stddev,
    max(intercept) + max(slope) * (max(t) + 1) AS next_day_price
FROM fitted
GROUP BY ALL
