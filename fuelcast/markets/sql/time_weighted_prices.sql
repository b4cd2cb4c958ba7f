WITH standing AS (
    SELECT station_id, fuel_type, price, make_timestamp(epoch_us(collected_at_ts)) AS since, least(
        since + INTERVAL 24 HOUR,
        lead(since) OVER (PARTITION BY station_id, fuel_type ORDER BY collected_at_ts, event_id)
    ) AS until
    FROM observations
    WHERE station_id IS NOT NULL
), pieces AS (
    SELECT *, epoch_us(least(until, price_date + 1)) - epoch_us(greatest(since, price_date)) AS micros
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS price_date FROM standing)
)
SELECT
    station_id, fuel_type, price_date,
    sum(micros) / 3.6e9 AS covered_hours,
    sum(price * micros) / sum(micros) AS time_weighted_price
FROM pieces
WHERE micros > 0
GROUP BY ALL
