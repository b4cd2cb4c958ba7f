-- uses: sink_json_by_date
WITH replayed AS (
    SELECT * REPLACE (trim(effective_date, ' ') AS effective_date)
    FROM replayed_reports
    WHERE regexp_full_match(effective_date, ' *\d{4}-\d\d-\d\d *')
        AND try_cast(effective_date AS DATE) IS NOT NULL
)
SELECT * FROM sink_json_by_date ANTI JOIN replayed USING (effective_date)
UNION ALL
SELECT * FROM replayed
