-- uses: judged_deliveries
WITH windowed AS (
    SELECT *, unnest(if(collected_at_ts IS NULL, [0], [0, 1, 2, 3])) AS slides_back
    FROM judged_deliveries LEFT JOIN price_rules USING (country_code, fuel_type)
    WHERE delivery = 'first'
)
SELECT
    source_api,
    to_timestamp((floor(epoch(collected_at_ts) / 21600) - slides_back) * 21600) AS window_start,
    count(*) AS total_rows,
    count(*) FILTER (price IS NULL) AS null_price_rows,
    count(defect) AS incomplete_rows,
    count(*) FILTER (defect IS NULL AND (price BETWEEN min_price AND max_price) IS NOT TRUE) AS forbidden_price_rows
FROM windowed
GROUP BY ALL
