SELECT count(*) AS distinct_stations FROM (SELECT DISTINCT station_id FROM price_reports)
