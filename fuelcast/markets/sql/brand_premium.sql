-- uses: daily_features
WITH compared AS (
    SELECT effective_date, country_code, fuel_type, geohash, a.brand,
        avg(a.avg_price - b.avg_price) AS premium,
        max(a.avg_price - b.avg_price) <= 1e-6 AS cheapest
    FROM daily_features a JOIN daily_features b USING (effective_date, country_code, fuel_type, geohash)
    WHERE a.brand != b.brand
    GROUP BY ALL
)
SELECT
    date_trunc('month', effective_date)::DATE AS month_start, country_code, fuel_type, brand,
    count(*) AS cell_days,
    count(DISTINCT geohash) AS cells,
    avg(premium) AS mean_premium,
    avg(cheapest::INT) AS cheapest_share
FROM compared
GROUP BY ALL
