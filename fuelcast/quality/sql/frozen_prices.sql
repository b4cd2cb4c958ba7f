-- uses: closing_prices
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY station_id, fuel_type ORDER BY effective_date)
            - row_number() OVER (PARTITION BY station_id, fuel_type, price ORDER BY effective_date) AS run,
        effective_date = max(effective_date) OVER (PARTITION BY station_id, fuel_type) AS is_last
    FROM closing_prices
)
SELECT
    station_id, fuel_type, min(effective_date) AS first_date, max(effective_date) AS last_date, price,
    count(*)::INT AS reported_days, bool_or(is_last) AS is_open
FROM numbered
GROUP BY station_id, fuel_type, price, run
HAVING last_date - first_date >= 14
