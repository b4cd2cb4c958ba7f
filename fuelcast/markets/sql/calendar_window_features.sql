-- uses: daily_features
SELECT
    effective_date, country_code, fuel_type, brand, geohash, avg_price,
    avg(avg_price) OVER (series RANGE INTERVAL 6 DAY PRECEDING) AS calendar_avg_7d,
    avg(avg_price) OVER (series RANGE INTERVAL 29 DAY PRECEDING) AS calendar_avg_30d,
    (count(*) OVER (series RANGE INTERVAL 6 DAY PRECEDING))::INT AS days_in_7d,
    (count(*) OVER (series RANGE INTERVAL 29 DAY PRECEDING))::INT AS days_in_30d,
    stddev_pop(avg_price) OVER (series RANGE INTERVAL 6 DAY PRECEDING) AS calendar_volatility_7d,
    max(avg_price) OVER (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS yesterday_price,
    max(avg_price) OVER (series RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 1 DAY FOLLOWING)
        AS tomorrow_price,
    (effective_date - lag(effective_date) OVER series)::INT AS days_since_previous,
    (lead(effective_date) OVER series - effective_date)::INT AS days_until_next
FROM daily_features
WINDOW series AS (PARTITION BY country_code, fuel_type, brand, geohash ORDER BY effective_date)
