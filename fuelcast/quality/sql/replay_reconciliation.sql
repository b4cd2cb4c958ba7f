-- uses: judged_deliveries, curated_reports
WITH earlier AS (
    SELECT * FROM curated_reports
    WHERE effective_date IN (SELECT effective_date FROM judged_deliveries WHERE delivery = 'replayed')
), later AS (
    SELECT * EXCLUDE (delivery, raw, defect, reason) FROM judged_deliveries
    WHERE delivery = 'replayed' AND reason IS NULL
)
SELECT
    event_id,
    CASE WHEN earlier.price IS NULL THEN 'added' WHEN later.price IS NULL THEN 'missing' ELSE 'changed' END
        AS difference,
    earlier.effective_date AS old_date, earlier.price AS old_price,
    later.effective_date AS new_date, later.price AS new_price
FROM earlier FULL JOIN later USING (event_id)
WHERE event_id NOT IN (SELECT event_id FROM (FROM earlier INTERSECT FROM later))
