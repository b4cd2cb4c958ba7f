WITH numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered
), judged AS (
    SELECT *, bare != '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS goes FROM trimmed
)
SELECT
    doc_id,
    CASE WHEN any_value(documents.text) IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')
    END AS text,
    (count(*) FILTER (goes))::INT AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
