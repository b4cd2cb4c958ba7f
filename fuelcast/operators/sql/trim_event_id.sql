SELECT * REPLACE (trim(event_id, ' ') AS event_id) FROM price_reports
