-- uses: forecast_outcomes
SELECT
    a.country_code, a.fuel_type, a.model_uri AS model_a, b.model_uri AS model_b,
    count(*) AS shared_cases,
    sqrt(avg(a.miss ** 2)) AS rmse_a,
    sqrt(avg(b.miss ** 2)) AS rmse_b,
    count(*) FILTER (abs(b.miss) - abs(a.miss) > 1e-9) AS wins_a,
    count(*) FILTER (abs(a.miss) - abs(b.miss) > 1e-9) AS wins_b,
    count(*) FILTER (abs(abs(a.miss) - abs(b.miss)) <= 1e-9) AS tied_cases
FROM forecast_outcomes a
JOIN forecast_outcomes b ON a.model_uri < b.model_uri AND a.prediction_for_date = b.prediction_for_date
    AND (a.country_code, a.fuel_type, a.geohash) = (b.country_code, b.fuel_type, b.geohash)
    AND a.brand IS NOT DISTINCT FROM b.brand
WHERE a.actual IS NOT NULL
GROUP BY ALL
