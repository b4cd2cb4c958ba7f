-- uses: daily_features
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY country_code, fuel_type, brand, geohash) AS series FROM daily_features
), calendar AS (
    SELECT series, unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY))::DATE AS on_date
    FROM numbered
    GROUP BY series
)
SELECT
    on_date AS effective_date, a.country_code, a.fuel_type, a.brand, a.geohash,
    if(on_date = a.effective_date, a.avg_price, NULL) AS observed_price,
    a.avg_price AS carried_price,
    (on_date - a.effective_date)::INT AS days_since_observed,
    a.avg_price + (b.avg_price - a.avg_price) * days_since_observed / greatest(b.effective_date - a.effective_date, 1)
        AS interpolated_price
FROM calendar c
ASOF JOIN numbered a ON a.series = c.series AND c.on_date >= a.effective_date
ASOF JOIN numbered b ON b.series = c.series AND c.on_date <= b.effective_date
