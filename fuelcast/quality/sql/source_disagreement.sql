WITH closings AS (
    SELECT * FROM observations
    WHERE station_id IS NOT NULL AND source_api IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, station_id, fuel_type, effective_date, source_api
        ORDER BY collected_at_ts DESC, event_id DESC
    ) = 1
)
SELECT
    country_code, fuel_type, a.source_api AS source_a, b.source_api AS source_b,
    count(*) AS shared_cases,
    count(*) FILTER (a.price != b.price) AS conflicting_cases,
    avg(a.price - b.price) AS mean_difference,
    avg(abs(a.price - b.price)) AS mean_abs_difference,
    max(abs(a.price - b.price)) AS max_abs_difference
FROM closings a JOIN closings b USING (country_code, station_id, fuel_type, effective_date)
WHERE a.source_api < b.source_api
GROUP BY ALL
