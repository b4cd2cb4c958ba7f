-- uses: normalized_deliveries
SELECT raw.*, collected_at_ts FROM normalized_deliveries WHERE delivery = 'first'
