-- uses: curated_reports
WITH observations AS (FROM curated_reports)
SELECT * FROM ({daily_features})
