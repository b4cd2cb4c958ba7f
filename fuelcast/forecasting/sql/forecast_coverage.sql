-- uses: daily_features
WITH present AS (
    SELECT effective_date AS on_date, to_json([country_code, fuel_type, brand, geohash])::VARCHAR AS series
    FROM daily_features
), scored AS (
    SELECT effective_date AS on_date, to_json([country_code, fuel_type, brand, geohash])::VARCHAR AS series
    FROM forecast_log
), resting AS (
    SELECT on_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS on_date, series FROM present EXCEPT FROM present
), calendar AS (
    SELECT unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY))::DATE AS effective_date
    FROM forecast_log
)
SELECT
    effective_date,
    (SELECT count(*) FROM present WHERE on_date = effective_date) AS present_series,
    (SELECT count(*) FROM (FROM present INTERSECT FROM scored) WHERE on_date = effective_date) AS scored_series,
    (SELECT count(*) FROM (FROM present EXCEPT FROM scored) WHERE on_date = effective_date) AS skipped_series,
    (SELECT count(*) FROM (FROM scored EXCEPT FROM present) WHERE on_date = effective_date) AS orphan_series,
    (SELECT count(*) FROM resting WHERE on_date = effective_date) AS resting_series
FROM calendar
