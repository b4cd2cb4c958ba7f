-- Only the brand and the previous price can be missing from a gold row.
-- uses: feature_fill_values
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    (SELECT slot FROM train_categories WHERE feature = 'country_code' AND category = country_code) AS country_slot,
    (SELECT slot FROM train_categories WHERE feature = 'fuel_type' AND category = fuel_type) AS fuel_slot,
    (SELECT slot FROM train_categories WHERE feature = 'brand' AND category = filled_brand) AS brand_slot,
    (SELECT slot FROM train_categories WHERE feature = 'geohash' AND category = geohash) AS geohash_slot,
    avg_price, moving_avg_7d, moving_avg_30d, volatility_7d,
    coalesce(lag_1d_price, (SELECT fill_number FROM feature_fill_values WHERE feature = 'lag_1d_price'))
        AS lag_1d_price,
    stations_count::DOUBLE AS stations_count, day_of_week::DOUBLE AS day_of_week, is_weekend::DOUBLE AS is_weekend,
    (SELECT count(*) + 8 FROM train_categories)::INT AS input_size
FROM (
    SELECT *, coalesce(brand, (SELECT fill_text FROM feature_fill_values WHERE feature = 'brand')) AS filled_brand
    FROM daily_features
)
