-- uses: daily_features
SELECT * FROM daily_features QUALIFY effective_date = max(effective_date) OVER ()
