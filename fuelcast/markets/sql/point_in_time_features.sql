-- uses: curated_reports, daily_features
WITH delivered AS (
    WITH observations AS (FROM curated_reports) SELECT * FROM ({located_observations})
)
SELECT
    e.event_id, e.effective_date, e.country_code, e.fuel_type, e.brand, e.geohash, e.price,
    g.effective_date AS feature_date,
    (e.effective_date - g.effective_date)::INT AS feature_age_days,
    g.avg_price, g.moving_avg_7d, g.moving_avg_30d, g.volatility_7d
FROM delivered e
LEFT JOIN daily_features g ON g.effective_date < e.effective_date
    AND (g.country_code, g.fuel_type, g.geohash) = (e.country_code, e.fuel_type, e.geohash)
    AND g.brand IS NOT DISTINCT FROM e.brand
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY g.effective_date DESC) = 1
