SELECT * FROM replayed_reports
