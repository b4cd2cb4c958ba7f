-- The silver rows of the landed JSON lines, without their load time.
-- uses: judged_deliveries
SELECT * EXCLUDE (delivery, raw, defect, reason) FROM judged_deliveries WHERE delivery = 'landed' AND reason IS NULL
