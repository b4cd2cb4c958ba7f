-- uses: located_observations
WITH cells AS (
    SELECT effective_date, country_code, fuel_type, geohash, x >> 2 AS east, y >> 3 AS north, avg(price) AS cell_price
    FROM located_observations
    GROUP BY ALL
)
SELECT
    a.effective_date, a.country_code, a.fuel_type, a.geohash, a.cell_price,
    count(b.cell_price)::INT AS neighbour_cells,
    avg(b.cell_price) AS neighbour_price,
    min(b.cell_price) AS neighbour_min_price
FROM cells a
LEFT JOIN cells b ON a.effective_date = b.effective_date AND a.country_code = b.country_code
    AND a.fuel_type = b.fuel_type AND a.geohash != b.geohash
    AND abs(a.north - b.north) <= 1 AND abs(a.east - b.east) IN (0, 1, 8191)
GROUP BY ALL
