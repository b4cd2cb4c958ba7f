-- uses: located_observations
SELECT
    forecast_id, model_uri, prediction_for_date, predicted_price_next_day,
    count(price) AS reports,
    avg(price) AS actual_price,
    avg(predicted_price_next_day - price) AS forecast_error
FROM forecast_log f
LEFT JOIN located_observations o ON o.effective_date = f.prediction_for_date
    AND (o.country_code, o.fuel_type, o.geohash) = (f.country_code, f.fuel_type, f.geohash)
    AND o.brand IS NOT DISTINCT FROM f.brand
GROUP BY ALL
