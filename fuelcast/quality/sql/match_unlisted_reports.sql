WITH unlisted AS (
    SELECT * FROM observations ANTI JOIN station_profiles USING (station_id, fuel_type)
), measured AS (
    SELECT event_id, p.station_id, 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(u.latitude - p.latitude) / 2) ** 2
        + cos(radians(u.latitude)) * cos(radians(p.latitude)) * sin(radians(u.longitude - p.longitude) / 2) ** 2
    ))) AS metres
    FROM (FROM unlisted WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) u
    JOIN station_profiles p USING (country_code, fuel_type)
)
SELECT
    event_id, u.station_id AS reported_station_id, fuel_type,
    count(metres) AS candidates,
    first(m.station_id ORDER BY round(metres * 1000), m.station_id) AS matched_station_id,
    first(metres ORDER BY round(metres * 1000), m.station_id) AS distance_m
FROM unlisted u LEFT JOIN (FROM measured WHERE metres <= 250) m USING (event_id)
GROUP BY ALL
