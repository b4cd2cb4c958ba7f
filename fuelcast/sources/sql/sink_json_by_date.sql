SELECT * REPLACE (trim(effective_date, ' ') AS effective_date)
FROM price_reports
WHERE regexp_full_match(effective_date, ' *\d{4}-\d\d-\d\d *') AND try_cast(effective_date AS DATE) IS NOT NULL
