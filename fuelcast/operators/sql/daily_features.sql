-- uses: located_observations
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    avg(price) AS avg_price,
    stddev_pop(price) AS station_price_stddev,
    count(DISTINCT station_id) AS stations_count,
    avg(avg(price)) OVER (series ROWS 6 PRECEDING) AS moving_avg_7d,
    avg(avg(price)) OVER (series ROWS 29 PRECEDING) AS moving_avg_30d,
    stddev_pop(avg(price)) OVER (series ROWS 6 PRECEDING) AS volatility_7d,
    lag(avg(price)) OVER series AS lag_1d_price,
    lead(avg(price)) OVER series AS target_next_day_price,
    (dayofweek(effective_date) + 1)::INT AS day_of_week,
    (isodow(effective_date) >= 6)::INT AS is_weekend
FROM located_observations
GROUP BY effective_date, country_code, fuel_type, brand, geohash
WINDOW series AS (PARTITION BY country_code, fuel_type, brand, geohash ORDER BY effective_date)
