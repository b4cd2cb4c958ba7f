SELECT station_id, fuel_type, effective_date, price
FROM observations
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, fuel_type, effective_date ORDER BY collected_at_ts DESC, event_id DESC
) = 1
