WITH days AS (
    SELECT source_api, unnest((
        SELECT generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY) FROM observations
    ))::DATE AS effective_date
    FROM (SELECT DISTINCT source_api FROM observations)
), counted AS (
    SELECT d.source_api, d.effective_date, count(o.event_id) AS row_count
    FROM days d
    LEFT JOIN observations o ON o.source_api IS NOT DISTINCT FROM d.source_api AND o.effective_date = d.effective_date
    GROUP BY ALL
)
SELECT *,
    median(row_count) OVER (
        PARTITION BY source_api ORDER BY effective_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    CASE WHEN row_count < 1 THEN 'empty' WHEN row_count < usual_rows / 2 THEN 'low' ELSE 'ok' END AS gate_status
FROM counted
