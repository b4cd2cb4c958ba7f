-- uses: parsed_lines
WITH declared AS (
    SELECT ['price', 'tax_percent', 'latitude', 'longitude'] AS numbers, numbers || [
        'event_id', 'country_code', 'region_code', 'city', 'station_id', 'brand', 'fuel_type', 'currency',
        'effective_date', 'collected_at', 'source_api'
    ] AS fields, *
    FROM parsed_lines
    WHERE NOT is_blank
), examined AS (
    SELECT *, unnest(CASE WHEN doc IS NULL THEN [''] ELSE list_distinct(fields || json_keys(doc)) END) AS field_name
    FROM declared
), problems AS (
    SELECT *, json_type(doc, '/' || field_name) AS kind, CASE
        WHEN doc IS NULL THEN 'broken'
        WHEN NOT list_contains(fields, field_name) THEN 'unknown'
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'NULL' THEN 'null_value'
        WHEN list_contains(numbers, field_name) AND kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'wrong_type'
        WHEN NOT list_contains(numbers, field_name) AND kind != 'VARCHAR' THEN 'wrong_type'
    END AS problem
    FROM examined
)
SELECT
    folder_date, field_name, problem,
    count(*) AS line_count,
    min(line_id) AS first_line_id,
    min(folder_date) OVER (PARTITION BY field_name, problem) AS first_seen
FROM problems
WHERE problem IS NOT NULL
GROUP BY folder_date, field_name, problem
