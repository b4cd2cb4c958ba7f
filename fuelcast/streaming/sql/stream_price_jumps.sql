SELECT
    event_id, station_id, fuel_type, collected_at_ts, price,
    lag(event_id) OVER pump AS previous_event_id,
    lag(price) OVER pump AS previous_price,
    price / previous_price - 1 AS change_ratio
FROM observations
WHERE station_id IS NOT NULL
WINDOW pump AS (PARTITION BY station_id, fuel_type ORDER BY collected_at_ts, event_id)
QUALIFY abs(change_ratio) > 0.050000001
