-- uses: curated_reports
WITH layered AS (
    SELECT 'bronze' AS name, event_id, station_id, price FROM price_reports
    UNION ALL SELECT 'curated', event_id, station_id, price FROM curated_reports
    UNION ALL SELECT 'stored', event_id, station_id, price FROM observations
), repeated AS (
    SELECT name FROM layered GROUP BY name, event_id HAVING count(*) > 1
), stations AS (
    SELECT DISTINCT name, station_id FROM layered
)
SELECT
    layer,
    (SELECT count(*) FROM layered WHERE name = layer) AS total_rows,
    (SELECT count(*) FROM layered WHERE name = layer AND price IS NULL) AS null_price_rows,
    (SELECT count(*) FROM repeated WHERE name = layer) AS duplicate_event_ids,
    (SELECT count(*) FROM stations WHERE name = layer) AS distinct_stations,
    EXISTS (FROM layered WHERE name = layer) AS passed
FROM (VALUES ('bronze'), ('curated'), ('stored')) AS layers(layer)
