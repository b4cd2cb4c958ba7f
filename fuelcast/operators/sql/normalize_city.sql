-- uses: normalized_deliveries
SELECT raw.* REPLACE (n.city AS city) FROM normalized_deliveries n WHERE delivery = 'first'
