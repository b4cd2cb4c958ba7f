WITH days AS (
    SELECT station_id, fuel_type, base_price, unnest((
        SELECT generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY) FROM observations
    ))::DATE AS effective_date
    FROM station_profiles
)
SELECT
    station_id, fuel_type, effective_date,
    base_price * (1 + 0.035 * sin(2 * pi() * dayofyear(effective_date) / 365))
        * if(dayname(effective_date) IN ('Friday', 'Saturday'), 1.01, 0.995) AS expected_price,
    count(price) AS reports,
    avg(price) AS observed_price,
    observed_price - expected_price AS price_gap
FROM days LEFT JOIN observations USING (station_id, fuel_type, effective_date)
GROUP BY station_id, fuel_type, effective_date, base_price
