-- uses: forecast_outcomes
SELECT
    model_uri, country_code, fuel_type, brand, geohash,
    count(miss) AS cases, avg(miss) AS bias, stddev_samp(miss) / sqrt(count(miss)) AS standard_error
FROM forecast_outcomes
GROUP BY ALL
HAVING cases >= 10 AND abs(bias) > 3 * standard_error + 1e-6
