SELECT * FROM (
    SELECT event_id, unnest([
        if(p.station_id IS NULL, 'unlisted', NULL),
        if(abs(o.latitude) > 90 OR abs(o.longitude) > 180, 'invalid_position', NULL),
        if(o.country_code != p.country_code, 'country_code', NULL),
        if(o.region_code != p.region_code, 'region_code', NULL),
        if(o.brand != p.brand, 'brand', NULL),
        if(o.currency != p.currency, 'currency', NULL),
        if(
            abs(o.latitude) <= 90 AND abs(o.longitude) <= 180
            AND sin(radians(o.latitude - p.latitude) / 2) ** 2
                + cos(radians(o.latitude)) * cos(radians(p.latitude))
                * sin(radians(o.longitude - p.longitude) / 2) ** 2 > sin(1 / (2 * 6371)) ** 2,
            'distant', NULL
        )
    ]) AS problem, o.station_id, o.fuel_type
    FROM observations o LEFT JOIN station_profiles p USING (station_id, fuel_type)
)
WHERE problem IS NOT NULL
