-- uses: located_observations
WITH newest AS (
    SELECT * FROM located_observations
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, fuel_type ORDER BY effective_date DESC, collected_at_ts DESC, event_id DESC
    ) = 1
)
SELECT
    country_code, fuel_type, geohash, (row_number() OVER (cell ORDER BY price, station_id))::INT AS price_rank,
    station_id, brand, price, effective_date,
    count(*) OVER cell AS stations_in_cell,
    avg(price) OVER cell AS cell_avg_price
FROM newest
WHERE effective_date >= (SELECT max(effective_date) - 6 FROM observations)
WINDOW cell AS (PARTITION BY country_code, fuel_type, geohash)
QUALIFY price_rank <= 3
