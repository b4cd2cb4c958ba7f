-- uses: located_observations
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    count(*) AS reports,
    avg(price) AS avg_price,
    stddev_pop(price) AS station_price_stddev,
    count(DISTINCT station_id) AS stations_count,
    max(collected_at_ts) AS last_collected_at
FROM located_observations
GROUP BY ALL
