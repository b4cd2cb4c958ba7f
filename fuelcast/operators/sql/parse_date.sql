-- uses: normalized_deliveries
SELECT raw.* REPLACE (n.effective_date AS effective_date) FROM normalized_deliveries n WHERE delivery = 'first'
