-- uses: closing_prices
WITH newest AS (
    SELECT *, count(*) OVER pump AS reports
    FROM observations
    WHERE station_id IS NOT NULL
    WINDOW pump AS (PARTITION BY station_id, fuel_type)
    QUALIFY row_number() OVER (pump ORDER BY effective_date DESC, collected_at_ts DESC, event_id DESC) = 1
)
SELECT
    n.station_id, n.fuel_type, event_id, brand, n.price, n.effective_date, collected_at_ts,
    c.effective_date AS previous_date, c.price AS previous_price, reports
FROM newest n
ASOF LEFT JOIN closing_prices c
    ON c.station_id = n.station_id AND c.fuel_type = n.fuel_type AND n.effective_date > c.effective_date
