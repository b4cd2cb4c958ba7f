SELECT count(*) AS duplicate_event_ids FROM (SELECT 1 FROM price_reports GROUP BY event_id HAVING count(*) > 1)
