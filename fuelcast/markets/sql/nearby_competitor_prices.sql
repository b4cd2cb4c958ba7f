-- uses: closing_prices, station_distances
WITH rivals AS (
    SELECT d.station_id, d.fuel_type, effective_date, price AS rival_price
    FROM station_distances d JOIN closing_prices c ON c.station_id = d.other_id AND c.fuel_type = d.fuel_type
    WHERE metres <= 3000
)
SELECT
    station_id, fuel_type, effective_date, price,
    count(rival_price) AS competitors,
    count(*) FILTER (rival_price < price) AS cheaper_competitors,
    min(rival_price) AS competitor_min_price,
    avg(rival_price) AS competitor_avg_price
FROM closing_prices
SEMI JOIN station_profiles USING (station_id, fuel_type)
LEFT JOIN rivals USING (station_id, fuel_type, effective_date)
GROUP BY ALL
