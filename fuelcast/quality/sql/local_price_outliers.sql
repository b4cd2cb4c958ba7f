WITH centred AS (
    SELECT *, round(price::VARCHAR::DECIMAL(38, 18) * 1000)::DOUBLE AS mills,
        median(mills) OVER region_day AS centre, count(*) OVER region_day AS group_rows
    FROM observations
    WINDOW region_day AS (PARTITION BY country_code, region_code, fuel_type, effective_date)
), measured AS (
    SELECT *,
        median(abs(mills - centre)) OVER (PARTITION BY country_code, region_code, fuel_type, effective_date) AS spread
    FROM centred
)
SELECT
    event_id, country_code, region_code, fuel_type, effective_date, price,
    centre / 1000 AS median_price, spread / 1000 AS median_deviation, group_rows
FROM measured
WHERE group_rows >= 5 AND abs(mills - centre) > 5 * spread AND 10 * abs(mills - centre) > centre
