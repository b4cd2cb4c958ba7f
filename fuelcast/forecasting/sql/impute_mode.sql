-- uses: feature_fill_values
SELECT
    effective_date, country_code, fuel_type, brand, geohash,
    coalesce(country_code, fills['country_code']) AS filled_country_code,
    coalesce(fuel_type, fills['fuel_type']) AS filled_fuel_type,
    coalesce(brand, fills['brand']) AS filled_brand,
    coalesce(geohash, fills['geohash']) AS filled_geohash
FROM (SELECT *, (SELECT map(list(feature), list(fill_text)) FROM feature_fill_values) AS fills FROM daily_features)
