-- uses: judged_deliveries
SELECT raw.*, reason FROM judged_deliveries WHERE delivery = 'first' AND reason IS NOT NULL
