-- uses: training_split
SELECT
    predictor, country_code, fuel_type,
    count(*) AS row_count,
    avg(abs(guess - target_next_day_price)) AS mae,
    sqrt(avg((guess - target_next_day_price) ** 2)) AS rmse,
    if(stddev_pop(target_next_day_price) < 1e-6, (rmse < 1e-6)::DOUBLE, 1 - rmse ** 2 / var_pop(target_next_day_price))
        AS r2
FROM training_split UNPIVOT (guess FOR predictor IN (avg_price, moving_avg_7d, moving_avg_30d))
WHERE split_name = 'validation'
GROUP BY GROUPING SETS ((predictor, country_code, fuel_type), (predictor))
