SELECT count(*) AS total_rows FROM price_reports
