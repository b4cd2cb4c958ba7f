-- uses: forecast_outcomes
SELECT
    model_uri, country_code, fuel_type,
    count(*) AS cases,
    count(*) FILTER (abs(actual - price_before) > 1e-6) AS moves,
    avg(CASE
        WHEN actual - price_before > 1e-6 THEN predicted_price_next_day - price_before > 1e-6
        WHEN actual - price_before < -1e-6 THEN predicted_price_next_day - price_before < -1e-6
    END::INT) AS direction_share,
    sqrt(avg(miss ** 2)) AS rmse,
    sqrt(avg((actual - price_before) ** 2)) AS no_change_rmse,
    if(no_change_rmse < 1e-6, NULL, 1 - rmse / no_change_rmse) AS skill
FROM forecast_outcomes
WHERE price_before IS NOT NULL
GROUP BY model_uri, country_code, fuel_type
