WITH cases AS (
    SELECT country_code, region_code, station_id, effective_date,
        avg(price) FILTER (fuel_type = 'ETHANOL') / avg(price) FILTER (fuel_type = 'GASOLINE') AS ratio
    FROM observations
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    country_code, region_code, date_trunc('week', effective_date)::DATE AS week_start,
    count(*) AS station_days,
    count(DISTINCT station_id) AS stations_count,
    avg(ratio) AS mean_ratio,
    avg((ratio < 0.700000001)::INT) AS ethanol_share
FROM cases
WHERE ratio IS NOT NULL
GROUP BY ALL
