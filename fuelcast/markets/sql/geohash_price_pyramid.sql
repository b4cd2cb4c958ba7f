-- uses: located_observations
WITH zoomed AS (
    SELECT *, unnest([3, 4, 5, 6]) AS cell_length, unnest([8, 10, 13, 15]) AS x_bits, unnest([7, 10, 12, 15]) AS y_bits
    FROM located_observations
)
SELECT
    cell_length, fine_geohash[:cell_length] AS geohash, country_code, fuel_type,
    date_trunc('week', effective_date)::DATE AS week_start,
    ((y >> (15 - y_bits)) + 0.5) * 180 / 2 ** y_bits - 90 AS center_latitude,
    ((x >> (15 - x_bits)) + 0.5) * 360 / 2 ** x_bits - 180 AS center_longitude,
    count(*) AS reports,
    count(DISTINCT station_id) AS stations_count,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM zoomed
GROUP BY ALL
