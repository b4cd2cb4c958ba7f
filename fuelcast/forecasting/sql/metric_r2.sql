-- uses: forecast_outcomes
SELECT model_uri,
    if(stddev_pop(actual) < 1e-6, (avg(miss ** 2) < 1e-12)::DOUBLE, 1 - avg(miss ** 2) / var_pop(actual)) AS r2
FROM forecast_outcomes
GROUP BY model_uri
