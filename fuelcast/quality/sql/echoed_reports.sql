WITH marked AS (
    SELECT *, coalesce(epoch_us(collected_at_ts) - lag(epoch_us(collected_at_ts)) OVER (
        PARTITION BY station_id, fuel_type, effective_date, price ORDER BY collected_at_ts, event_id
    ) <= 600000000, false) AS is_echo
    FROM observations
    WHERE station_id IS NOT NULL
), chained AS (
    SELECT *, sum((NOT is_echo)::INT) OVER (
        PARTITION BY station_id, fuel_type, effective_date, price ORDER BY collected_at_ts, event_id
    ) AS chain_number
    FROM marked
)
SELECT
    event_id, station_id, fuel_type, effective_date, price,
    first_value(event_id) OVER one_chain AS original_event_id,
    row_number() OVER one_chain - 1 AS echo_number
FROM chained
WINDOW one_chain AS (
    PARTITION BY station_id, fuel_type, effective_date, price, chain_number ORDER BY collected_at_ts, event_id
)
QUALIFY echo_number > 0
