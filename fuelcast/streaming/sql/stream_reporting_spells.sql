WITH marked AS (
    SELECT station_id, collected_at_ts, epoch_us(collected_at_ts) AS micros,
        micros - lag(micros) OVER (PARTITION BY station_id ORDER BY collected_at_ts) > 48 * 3.6e9 AS after_outage
    FROM observations
    WHERE station_id IS NOT NULL
), numbered AS (
    SELECT *, sum(coalesce(after_outage::INT, 0)) OVER (PARTITION BY station_id ORDER BY micros) AS spell FROM marked
)
SELECT
    station_id, min(collected_at_ts) AS spell_start, max(collected_at_ts) AS spell_end, count(*) AS reports,
    (min(micros) - lag(max(micros)) OVER (PARTITION BY station_id ORDER BY spell)) / 3.6e9 AS silence_hours
FROM numbered
GROUP BY station_id, spell
