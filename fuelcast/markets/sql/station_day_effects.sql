-- uses: station_daily_means
WITH RECURSIVE fitted AS (
    SELECT *, 0 AS sweep, 0::DOUBLE AS day_level, 0::DOUBLE AS premium FROM station_daily_means
    UNION ALL
    SELECT * REPLACE (avg(price - day_level) OVER (PARTITION BY country_code, fuel_type, station_id) AS premium)
    FROM (
        SELECT * REPLACE (
            sweep + 1 AS sweep,
            avg(price - premium) OVER (PARTITION BY country_code, fuel_type, effective_date) AS day_level
        )
        FROM fitted
        WHERE fitted.sweep < 10
    )
)
SELECT
    country_code, fuel_type, station_id, count(*) AS reported_days, max(fitted.premium) AS premium,
    sqrt(avg((price - day_level - fitted.premium) ** 2)) AS residual_rmse
FROM fitted
WHERE sweep = 10
GROUP BY ALL
