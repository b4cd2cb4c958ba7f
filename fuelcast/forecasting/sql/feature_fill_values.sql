-- uses: train_categories
WITH numbers AS (
    SELECT COLUMNS(
        * EXCLUDE (effective_date, country_code, fuel_type, brand, geohash, target_next_day_price, split_name)
    )::DOUBLE
    FROM training_split
    WHERE split_name = 'train'
), fills AS (
    SELECT feature, first(category ORDER BY train_rows DESC, category) AS fill_text FROM train_categories GROUP BY ALL
    UNION ALL BY NAME
    SELECT feature, median(number) AS fill_number FROM numbers UNPIVOT (number FOR feature IN (COLUMNS(*))) GROUP BY ALL
), gaps AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (effective_date, station_price_stddev, target_next_day_price)))
    FROM daily_features
)
SELECT feature, fill_text, fill_number, rows_to_fill
FROM gaps UNPIVOT (rows_to_fill FOR feature IN (COLUMNS(*))) LEFT JOIN fills USING (feature)
