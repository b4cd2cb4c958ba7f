-- uses: drop_incomplete
WITH versions AS (
    SELECT *, (row_number() OVER newest_first)::INT AS version_rank, lead(v) OVER newest_first AS older
    FROM (SELECT DISTINCT * FROM drop_incomplete) AS v
    WINDOW newest_first AS (
        PARTITION BY event_id
        ORDER BY collected_at_ts DESC, country_code, region_code, city, station_id, brand, fuel_type, currency,
            price, tax_percent, latitude, longitude, effective_date, source_api
    )
    QUALIFY count(*) OVER (PARTITION BY event_id) > 1
)
SELECT
    event_id, version_rank, collected_at_ts, price,
    older.price AS previous_price,
    CASE WHEN older IS NOT NULL THEN concat_ws(
        ',',
        if(country_code IS DISTINCT FROM older.country_code, 'country_code', NULL),
        if(region_code IS DISTINCT FROM older.region_code, 'region_code', NULL),
        if(city IS DISTINCT FROM older.city, 'city', NULL),
        if(station_id IS DISTINCT FROM older.station_id, 'station_id', NULL),
        if(brand IS DISTINCT FROM older.brand, 'brand', NULL),
        if(fuel_type IS DISTINCT FROM older.fuel_type, 'fuel_type', NULL),
        if(currency IS DISTINCT FROM older.currency, 'currency', NULL),
        if(price IS DISTINCT FROM older.price, 'price', NULL),
        if(tax_percent IS DISTINCT FROM older.tax_percent, 'tax_percent', NULL),
        if(latitude IS DISTINCT FROM older.latitude, 'latitude', NULL),
        if(longitude IS DISTINCT FROM older.longitude, 'longitude', NULL),
        if(effective_date IS DISTINCT FROM older.effective_date, 'effective_date', NULL),
        if(collected_at_ts IS DISTINCT FROM older.collected_at_ts, 'collected_at_ts', NULL),
        if(source_api IS DISTINCT FROM older.source_api, 'source_api', NULL)
    ) END AS changed_columns
FROM versions
