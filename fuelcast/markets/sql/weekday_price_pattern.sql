-- uses: daily_features
WITH full_weeks AS (
    SELECT *, avg_price / avg(avg_price) OVER one_week AS ratio,
        avg_price - min(avg_price) OVER one_week <= 1e-6 AS cheapest
    FROM daily_features
    WINDOW one_week AS (PARTITION BY country_code, fuel_type, brand, geohash, date_trunc('week', effective_date))
    QUALIFY count(*) OVER one_week = 7
)
SELECT
    country_code, fuel_type, day_of_week, is_weekend,
    count(*) AS series_weeks, avg(ratio) AS mean_ratio, avg(cheapest::INT) AS cheapest_share
FROM full_weeks
GROUP BY ALL
