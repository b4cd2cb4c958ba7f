-- The rows of all three raw deliveries in silver's spelling and types, each beside its raw form.
-- uses: read_bronze_json
WITH deliveries AS (
    SELECT 'first' AS delivery, raw, * FROM price_reports AS raw
    UNION ALL SELECT 'replayed', raw, * FROM replayed_reports AS raw
    UNION ALL SELECT 'landed', raw, * FROM read_bronze_json AS raw
)
SELECT
    delivery,
    raw,
    trim(event_id, ' ') AS event_id,
    upper(trim(country_code, ' ')) AS country_code,
    upper(trim(region_code, ' ')) AS region_code,
    array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(trim(city, ' ')), ' ')], ' ') AS city,
    upper(trim(station_id, ' ')) AS station_id,
    upper(trim(brand, ' ')) AS brand,
    upper(trim(fuel_type, ' ')) AS fuel_type,
    upper(trim(currency, ' ')) AS currency,
    price, tax_percent, latitude, longitude,
    CASE WHEN regexp_full_match(effective_date, ' *\d{4}-\d\d-\d\d *')
        THEN try_cast(effective_date AS DATE)
    END AS effective_date,
    try_cast(CASE
        WHEN regexp_full_match(collected_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *')
            THEN trim(collected_at) || 'Z'
        WHEN regexp_full_match(
            collected_at, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d) *'
        ) THEN trim(collected_at)
    END AS TIMESTAMPTZ) AS collected_at_ts,
    upper(trim(source_api, ' ')) AS source_api
FROM deliveries
