-- uses: located_observations, daily_features
WITH served AS (
    SELECT run_date, effective_date, country_code, fuel_type, [brand] AS brand_key, geohash,
        avg(price) AS avg_price,
        avg(avg(price)) OVER (series ROWS 6 PRECEDING) AS moving_avg_7d,
        avg(avg(price)) OVER (series ROWS 29 PRECEDING) AS moving_avg_30d,
        stddev_pop(avg(price)) OVER (series ROWS 6 PRECEDING) AS volatility_7d,
        lag(avg(price)) OVER series AS lag_1d_price,
        count(DISTINCT station_id) AS stations_count
    FROM located_observations JOIN (SELECT DISTINCT effective_date AS run_date FROM observations)
        ON ingested_at <= timezone('UTC', run_date + INTERVAL '28 hours 30 minutes')
    GROUP BY run_date, effective_date, country_code, fuel_type, brand, geohash
    WINDOW series AS (PARTITION BY run_date, country_code, fuel_type, brand, geohash ORDER BY effective_date)
    QUALIFY effective_date = run_date
)
SELECT effective_date, country_code, fuel_type, brand, geohash, run_date IS NOT NULL AS was_served,
    s.avg_price, s.moving_avg_7d, s.moving_avg_30d, s.volatility_7d, s.lag_1d_price, s.stations_count,
    day_of_week, is_weekend, target_next_day_price,
    greatest(
        abs(s.avg_price - f.avg_price), abs(s.moving_avg_7d - f.moving_avg_7d),
        abs(s.moving_avg_30d - f.moving_avg_30d), abs(s.volatility_7d - f.volatility_7d),
        abs(s.lag_1d_price - f.lag_1d_price)
    ) AS max_skew
FROM (SELECT *, [brand] AS brand_key FROM daily_features) f
LEFT JOIN served s USING (effective_date, country_code, fuel_type, brand_key, geohash)
