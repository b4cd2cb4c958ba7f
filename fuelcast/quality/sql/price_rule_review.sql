-- uses: dedupe_latest
WITH events AS (
    SELECT country_code, fuel_type, price,
        100 * count(*) OVER (market ORDER BY price) // count(*) OVER market AS percent_at_or_below
    FROM dedupe_latest
    WINDOW market AS (PARTITION BY country_code, fuel_type)
)
SELECT
    country_code, fuel_type, min_price, max_price,
    count(price) AS event_count,
    CASE WHEN any_value(min_price) IS NOT NULL THEN count(*) FILTER (price < min_price) END AS below_rule,
    CASE WHEN any_value(min_price) IS NOT NULL THEN count(*) FILTER (price > max_price) END AS above_rule,
    min(price) FILTER (percent_at_or_below >= 1) AS p01,
    min(price) FILTER (percent_at_or_below >= 50) AS p50,
    min(price) FILTER (percent_at_or_below >= 99) AS p99
FROM events FULL JOIN price_rules USING (country_code, fuel_type)
GROUP BY ALL
