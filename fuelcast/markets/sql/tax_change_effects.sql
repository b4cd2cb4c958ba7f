WITH rates AS (
    SELECT country_code, fuel_type, region_code, effective_date AS change_date, tax_percent AS new_rate
    FROM observations
    WHERE region_code IS NOT NULL AND isfinite(tax_percent)
    GROUP BY country_code, fuel_type, region_code, effective_date, tax_percent
    QUALIFY row_number() OVER (
        PARTITION BY country_code, fuel_type, region_code, effective_date ORDER BY count(*) DESC, tax_percent
    ) = 1
), changes AS (
    SELECT *, lag(new_rate) OVER (PARTITION BY country_code, fuel_type, region_code ORDER BY change_date) AS old_rate
    FROM rates
    QUALIFY new_rate != old_rate
), moves AS (
    SELECT country_code, fuel_type, change_date, region_code AS station_region,
        avg(price) FILTER (effective_date - change_date BETWEEN 0 AND 6)
            / avg(price) FILTER (effective_date - change_date BETWEEN -7 AND -1) - 1 AS move
    FROM observations JOIN (SELECT DISTINCT country_code, fuel_type, change_date FROM changes)
        USING (country_code, fuel_type)
    WHERE region_code IS NOT NULL AND station_id IS NOT NULL
    GROUP BY country_code, fuel_type, change_date, region_code, station_id
), marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM changes c
        WHERE c.country_code = m.country_code AND c.fuel_type = m.fuel_type AND c.region_code = m.station_region
            AND c.change_date - m.change_date BETWEEN -7 AND 6
    ) AS quiet
    FROM moves m
)
SELECT country_code, fuel_type, region_code, change_date, old_rate, new_rate,
    count(move) FILTER (station_region = region_code) AS region_stations,
    avg(move) FILTER (station_region = region_code) AS region_move,
    count(move) FILTER (quiet) AS control_stations,
    avg(move) FILTER (quiet) AS control_move,
    region_move - control_move AS price_effect
FROM changes LEFT JOIN marked USING (country_code, fuel_type, change_date)
GROUP BY country_code, fuel_type, region_code, change_date, old_rate, new_rate
