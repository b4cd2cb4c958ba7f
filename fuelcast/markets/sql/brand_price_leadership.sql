-- uses: daily_features
WITH changes AS (
    SELECT country_code, fuel_type, brand, geohash, today.effective_date, ln(today.avg_price / eve.avg_price) AS change
    FROM daily_features today JOIN daily_features eve USING (country_code, fuel_type, brand, geohash)
    WHERE eve.effective_date + 1 = today.effective_date
), paired AS (
    SELECT country_code, fuel_type, geohash, own.brand, own.effective_date, own.change,
        (rival.effective_date - own.effective_date)::INT AS lead_days, avg(rival.change) AS rival_change
    FROM changes own JOIN changes rival USING (country_code, fuel_type, geohash)
    WHERE own.brand != rival.brand AND abs(rival.effective_date - own.effective_date) <= 3
    GROUP BY ALL
)
SELECT country_code, fuel_type, brand, lead_days, count(*) AS pairs, count(DISTINCT geohash) AS cells,
    CASE WHEN count(*) >= 10 AND least(stddev_pop(change), stddev_pop(rival_change)) >= 1e-6
        THEN corr(change, rival_change)
    END AS correlation
FROM paired
GROUP BY country_code, fuel_type, brand, lead_days
