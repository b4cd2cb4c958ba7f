-- uses: count_rows, count_null_prices, count_duplicate_keys, count_distinct_stations
SELECT
    (FROM count_rows) AS total_rows,
    (FROM count_null_prices) AS null_price_rows,
    (FROM count_duplicate_keys) AS duplicate_event_ids,
    (FROM count_distinct_stations) AS distinct_stations
