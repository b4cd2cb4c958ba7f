-- uses: training_rows
SELECT *, if(
    row_number() OVER (ORDER BY effective_date, country_code, fuel_type, brand, geohash) <= 4 * count(*) OVER () // 5,
    'train', 'validation'
) AS split_name
FROM training_rows
