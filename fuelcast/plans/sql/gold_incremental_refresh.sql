-- uses: merged_events
WITH changed AS (
    SELECT * FROM merged_events WHERE change_type != 'kept'
    UNION ALL BY NAME
    SELECT * FROM observations ANTI JOIN (FROM merged_events WHERE change_type = 'kept') USING (event_id)
), touched AS (
    WITH observations AS (FROM changed) SELECT * FROM ({located_observations})
), gold AS (
    WITH observations AS (FROM merged_events) SELECT * FROM ({daily_features})
)
SELECT *, EXISTS (
    FROM touched t
    WHERE (t.country_code, t.fuel_type, t.geohash) = (gold.country_code, gold.fuel_type, gold.geohash)
    AND t.brand IS NOT DISTINCT FROM gold.brand
) AS series_touched
FROM gold
