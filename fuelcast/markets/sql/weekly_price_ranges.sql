SELECT
    station_id, fuel_type, date_trunc('week', effective_date)::DATE AS week_start,
    count(*) AS reports,
    first(price ORDER BY effective_date, collected_at_ts, event_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY effective_date, collected_at_ts, event_id) AS close_price,
    count(*) FILTER (price > price_before) AS rises,
    count(*) FILTER (price < price_before) AS cuts
FROM (
    SELECT *, lag(price) OVER (
        PARTITION BY station_id, fuel_type ORDER BY effective_date, collected_at_ts, event_id
    ) AS price_before
    FROM observations
    WHERE station_id IS NOT NULL
)
GROUP BY ALL
