-- uses: judged_deliveries
SELECT
    source_api, effective_date,
    count(*) AS raw_rows,
    count(defect) AS incomplete_rows,
    count(*) FILTER (reason = 'superseded') AS superseded_rows,
    count(*) FILTER (reason = 'no_price_rule') AS no_rule_rows,
    count(*) FILTER (reason = 'price_out_of_range') AS out_of_range_rows,
    count(*) FILTER (reason IS NULL) AS kept_rows
FROM judged_deliveries
WHERE delivery = 'first'
GROUP BY ALL
