-- uses: located_observations
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    count(*) FILTER (NOT late) AS on_time_rows,
    count(*) FILTER (late) AS late_rows,
    avg(price) FILTER (NOT late) AS first_avg_price,
    avg(price) AS final_avg_price,
    max(collected_at_ts) AS settled_at
FROM (
    SELECT *, epoch_us(collected_at_ts) > epoch_us(effective_date + 1 + TIME '04:30:00') AS late
    FROM located_observations
)
GROUP BY ALL
HAVING bool_or(late)
