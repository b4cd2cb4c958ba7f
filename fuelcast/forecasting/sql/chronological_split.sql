-- uses: training_split
SELECT effective_date, split_name, count(*) AS row_count FROM training_split GROUP BY ALL
UNION ALL
SELECT effective_date, 'unused', count(*) FROM daily_features
WHERE lag_1d_price IS NULL OR target_next_day_price IS NULL
GROUP BY effective_date
