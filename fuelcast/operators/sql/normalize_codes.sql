SELECT * REPLACE (
    upper(trim(country_code, ' ')) AS country_code,
    upper(trim(region_code, ' ')) AS region_code,
    upper(trim(station_id, ' ')) AS station_id,
    upper(trim(brand, ' ')) AS brand,
    upper(trim(fuel_type, ' ')) AS fuel_type,
    upper(trim(currency, ' ')) AS currency,
    upper(trim(source_api, ' ')) AS source_api
)
FROM price_reports
