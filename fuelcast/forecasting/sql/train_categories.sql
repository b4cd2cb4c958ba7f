-- Every category of the train rows, with its row count and the position of its indicator.
-- uses: training_split
SELECT feature, category, count(*) AS train_rows, (row_number() OVER (
    ORDER BY list_position(['country_code', 'fuel_type', 'brand', 'geohash'], feature), category
) - 1)::INT AS slot
FROM training_split UNPIVOT (category FOR feature IN (country_code, fuel_type, brand, geohash))
WHERE split_name = 'train'
GROUP BY feature, category
