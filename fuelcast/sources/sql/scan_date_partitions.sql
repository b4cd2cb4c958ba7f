-- uses: read_bronze_json
SELECT effective_date, count(*) AS row_count, count(price) AS priced_rows FROM read_bronze_json GROUP BY ALL
