-- Every landed line with its fields as the fixed bronze schema types them.
WITH lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
    FROM landing_lines
)
SELECT
    line_id, folder_date, doc, NOT regexp_matches(raw_line, '\S') AS is_blank,
    doc ->> 'event_id' AS event_id,
    doc ->> 'country_code' AS country_code,
    doc ->> 'region_code' AS region_code,
    doc ->> 'city' AS city,
    doc ->> 'station_id' AS station_id,
    doc ->> 'brand' AS brand,
    doc ->> 'fuel_type' AS fuel_type,
    doc ->> 'currency' AS currency,
    -- As JSON text, a quoted number keeps its quotes and does not cast.
    try_cast((doc -> 'price') || '' AS DOUBLE) AS price,
    try_cast((doc -> 'tax_percent') || '' AS DOUBLE) AS tax_percent,
    try_cast((doc -> 'latitude') || '' AS DOUBLE) AS latitude,
    try_cast((doc -> 'longitude') || '' AS DOUBLE) AS longitude,
    doc ->> 'effective_date' AS effective_date,
    doc ->> 'collected_at' AS collected_at,
    doc ->> 'source_api' AS source_api
FROM lines
