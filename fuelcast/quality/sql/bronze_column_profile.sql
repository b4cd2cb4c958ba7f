WITH cells AS (
    SELECT * FROM (SELECT * EXCLUDE (price, tax_percent, latitude, longitude) FROM price_reports)
    UNPIVOT INCLUDE NULLS (word FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT * FROM (SELECT price, tax_percent, latitude, longitude FROM price_reports)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, word IS NULL AND number IS NULL AS absent, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(copies) FILTER (absent), 0)::BIGINT AS null_rows,
    coalesce(sum(copies) FILTER (trim(word, ' ') = '' OR NOT isfinite(number)), 0)::BIGINT AS unusable_rows,
    count(*) FILTER (NOT absent) AS distinct_values,
    coalesce(max(copies) FILTER (NOT absent), 0) AS top_value_rows,
    max(length(word))::INT AS max_length,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    bool_or(absent) AND column_name != 'tax_percent' AS breaks_schema
FROM counted
GROUP BY column_name
