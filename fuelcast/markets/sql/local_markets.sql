-- uses: station_distances
WITH RECURSIVE links AS (
    SELECT * FROM station_distances WHERE metres <= 2000
), reachable AS (
    SELECT station_id, fuel_type, station_id AS member_id FROM station_profiles
    UNION
    SELECT r.station_id, r.fuel_type, l.other_id
    FROM reachable r JOIN links l ON l.station_id = r.member_id AND l.fuel_type = r.fuel_type
)
SELECT
    r.station_id, r.fuel_type, country_code,
    min(member_id) AS market_id,
    count(*) AS market_size,
    count(DISTINCT brand) AS market_brands,
    (SELECT count(*) FROM links l WHERE l.station_id = r.station_id AND l.fuel_type = r.fuel_type) AS direct_links
FROM reachable r JOIN station_profiles p ON p.station_id = r.member_id AND p.fuel_type = r.fuel_type
GROUP BY r.station_id, r.fuel_type, country_code
