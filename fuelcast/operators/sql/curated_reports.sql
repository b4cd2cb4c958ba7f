-- The silver rows of the raw delivery, without their load time.
-- uses: judged_deliveries
SELECT * EXCLUDE (delivery, raw, defect, reason) FROM judged_deliveries WHERE delivery = 'first' AND reason IS NULL
