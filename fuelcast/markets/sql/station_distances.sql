-- The distance between any two registered stations of one country and fuel.
SELECT fuel_type, a.station_id, b.station_id AS other_id, 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
))) AS metres
FROM station_profiles a JOIN station_profiles b USING (country_code, fuel_type)
WHERE a.station_id != b.station_id
