SELECT country_code, fuel_type, station_id, effective_date, avg(price) AS price
FROM observations
WHERE station_id IS NOT NULL
GROUP BY ALL
