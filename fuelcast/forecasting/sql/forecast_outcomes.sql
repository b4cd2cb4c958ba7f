-- Each model's last forecast for a series and day, with the mean price observed on it.
-- uses: daily_features
SELECT f.*, g.avg_price AS actual, g.lag_1d_price AS price_before, predicted_price_next_day - g.avg_price AS miss
FROM forecast_log f
LEFT JOIN daily_features g ON g.effective_date = f.prediction_for_date
    AND (g.country_code, g.fuel_type, g.geohash) = (f.country_code, f.fuel_type, f.geohash)
    AND g.brand IS NOT DISTINCT FROM f.brand
QUALIFY forecast_id = max(forecast_id) OVER (
    PARTITION BY model_uri, f.country_code, f.fuel_type, f.brand, f.geohash, prediction_for_date
)
