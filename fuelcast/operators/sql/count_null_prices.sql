SELECT count(*) AS null_price_rows FROM price_reports WHERE price IS NULL
