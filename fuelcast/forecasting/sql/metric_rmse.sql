-- uses: forecast_outcomes
SELECT model_uri, sqrt(avg(miss ** 2)) AS rmse FROM forecast_outcomes GROUP BY model_uri
