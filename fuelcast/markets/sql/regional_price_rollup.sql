SELECT
    CASE grouping(region_code, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'country' END AS area_level,
    date_trunc('month', effective_date)::DATE AS month_start, country_code, fuel_type, region_code, city,
    count(*) AS reports,
    count(DISTINCT station_id) AS stations_count,
    avg(price) AS avg_price,
    stddev_pop(price) AS price_stddev,
    min(price) AS min_price,
    max(price) AS max_price
FROM observations
GROUP BY month_start, country_code, fuel_type, ROLLUP (region_code, city)
