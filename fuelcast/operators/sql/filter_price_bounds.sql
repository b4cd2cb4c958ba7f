-- uses: drop_incomplete
SELECT r.*
FROM drop_incomplete r JOIN price_rules USING (country_code, fuel_type)
WHERE price BETWEEN min_price AND max_price
