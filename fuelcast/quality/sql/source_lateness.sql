WITH delays AS (
    SELECT source_api, date_trunc('week', effective_date)::DATE AS week_start,
        (epoch_us(collected_at_ts) - epoch_us(effective_date)) / 3.6e9 AS delay
    FROM observations
), ranked AS (
    SELECT *, 100 * count(*) OVER (feed ORDER BY delay) // count(*) OVER feed AS percent_at_or_below
    FROM delays
    WINDOW feed AS (PARTITION BY source_api, week_start)
)
SELECT
    source_api, week_start,
    count(*) AS reports,
    count(*) FILTER (delay < 0) AS early_reports,
    count(*) FILTER (delay > 28.5) AS late_reports,
    min(delay) FILTER (percent_at_or_below >= 50) AS median_delay_hours,
    min(delay) FILTER (percent_at_or_below >= 95) AS p95_delay_hours,
    max(delay) AS max_delay_hours
FROM ranked
GROUP BY ALL
