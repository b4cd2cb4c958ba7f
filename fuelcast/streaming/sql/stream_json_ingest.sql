-- uses: parsed_lines
WITH timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(collected_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')
            THEN try_cast(trim(collected_at) || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(
            collected_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d) *'
        ) THEN try_cast(trim(collected_at) AS TIMESTAMPTZ)
    END AS collected_at_ts
    FROM parsed_lines
), routed AS (
    SELECT *, CASE
        WHEN is_blank THEN 'blank'
        WHEN doc IS NULL THEN 'broken'
        WHEN event_id IS NULL OR collected_at_ts IS NULL OR price + latitude + longitude IS NULL THEN 'incomplete'
        ELSE 'accepted'
    END AS route
    FROM timed
)
SELECT
    line_id, route, folder_date AS effective_date,
    trim(event_id, ' ') AS event_id,
    upper(trim(country_code, ' ')) AS country_code,
    upper(trim(station_id, ' ')) AS station_id,
    upper(trim(fuel_type, ' ')) AS fuel_type,
    price, collected_at_ts
FROM routed
WHERE route = 'accepted'
UNION ALL BY NAME
SELECT line_id, route, folder_date AS effective_date FROM routed WHERE route != 'accepted'
