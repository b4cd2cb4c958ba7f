-- uses: latest_snapshot
SELECT
    effective_date, country_code, fuel_type, brand, geohash, effective_date + 1 AS prediction_for_date,
    avg_price AS predicted_price_next_day, 'unchanged-price' AS model_uri
FROM latest_snapshot
