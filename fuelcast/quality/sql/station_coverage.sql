WITH days AS (
    SELECT station_id, fuel_type, unnest((
        SELECT generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY) FROM observations
    ))::DATE AS effective_date
    FROM station_profiles
), marked AS (
    SELECT *, count(seen) OVER (PARTITION BY station_id, fuel_type ORDER BY effective_date) AS seen_so_far
    FROM days
    LEFT JOIN (SELECT DISTINCT station_id, fuel_type, effective_date, effective_date AS seen FROM observations)
        USING (station_id, fuel_type, effective_date)
), measured AS (
    SELECT *, sum((seen IS NULL)::INT) OVER (PARTITION BY station_id, fuel_type, seen_so_far) AS gap_days
    FROM marked
)
SELECT
    station_id, fuel_type,
    count(seen)::INT AS reported_days,
    (count(*) - count(seen))::INT AS missing_days,
    min(seen) AS first_date,
    max(seen) AS last_date,
    (count(DISTINCT seen_so_far) FILTER (seen IS NULL))::INT AS gap_count,
    max(gap_days)::INT AS longest_gap_days
FROM measured
GROUP BY ALL
