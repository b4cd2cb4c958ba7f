-- uses: judged_deliveries
SELECT * EXCLUDE (delivery, raw, defect, reason)
FROM judged_deliveries
WHERE delivery = 'first' AND defect IS NULL AND reason IS DISTINCT FROM 'superseded'
