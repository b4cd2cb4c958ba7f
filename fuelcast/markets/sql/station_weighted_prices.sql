-- uses: located_observations
WITH stations AS (
    SELECT effective_date, country_code, fuel_type, brand, geohash, station_id,
        count(*) AS sent, sum(price) AS total, avg(price) AS mean
    FROM located_observations
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    sum(sent)::BIGINT AS reports,
    count(*) AS stations_count,
    sum(total) / sum(sent) AS report_mean_price,
    avg(mean) AS station_mean_price,
    median(mean) AS station_median_price,
    max(sent) / sum(sent) AS top_station_share
FROM stations
GROUP BY ALL
