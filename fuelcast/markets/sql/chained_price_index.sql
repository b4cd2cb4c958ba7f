-- uses: station_daily_means
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY country_code, fuel_type ORDER BY effective_date) AS step
    FROM station_daily_means
), links AS (
    SELECT country_code, fuel_type, a.effective_date,
        count(b.price) AS matched_stations,
        coalesce(exp(avg(ln(a.price / b.price))), 1) AS daily_link
    FROM numbered a
    LEFT JOIN (SELECT * REPLACE (step + 1 AS step) FROM numbered) b USING (country_code, fuel_type, station_id, step)
    GROUP BY ALL
)
SELECT *, 100 * product(daily_link) OVER (PARTITION BY country_code, fuel_type ORDER BY effective_date) AS price_index
FROM links
