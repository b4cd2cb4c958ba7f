-- uses: forecast_outcomes
SELECT
    model_uri, country_code, fuel_type, date_trunc('week', prediction_for_date)::DATE AS week_start,
    count(*) AS forecasts,
    count(actual) AS matched_forecasts,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss ** 2)) AS rmse,
    if(stddev_pop(actual) < 1e-6, (rmse < 1e-6)::DOUBLE, 1 - avg(miss ** 2) / var_pop(actual)) AS r2
FROM forecast_outcomes
GROUP BY model_uri, country_code, fuel_type, week_start
