WITH daily AS (
    SELECT station_id, effective_date, brand
    FROM observations
    WHERE station_id IS NOT NULL AND brand IS NOT NULL
    GROUP BY station_id, effective_date, brand
    QUALIFY row_number() OVER (PARTITION BY station_id, effective_date ORDER BY count(*) DESC, brand) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY effective_date)
        - row_number() OVER (PARTITION BY station_id, brand ORDER BY effective_date) AS run
    FROM daily
)
SELECT
    station_id, (row_number() OVER station)::INT AS version_number, brand,
    min(effective_date) AS valid_from,
    lead(min(effective_date)) OVER station AS valid_to,
    count(*)::INT AS reported_days
FROM numbered
GROUP BY station_id, brand, run
WINDOW station AS (PARTITION BY station_id ORDER BY min(effective_date))
