-- Every normalized raw row with the reason for which curation discards it; null if it is kept.
-- uses: normalized_deliveries
WITH checked AS (
    SELECT *, CASE
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN effective_date IS NULL THEN 'bad_date'
        WHEN collected_at_ts IS NULL THEN 'bad_timestamp'
        WHEN coalesce(isnan(price), true) THEN 'missing_price'
        WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'missing_position'
    END AS defect
    FROM normalized_deliveries
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY delivery, event_id, defect
        ORDER BY collected_at_ts DESC, country_code, region_code, city, station_id, brand, fuel_type, currency,
            price, tax_percent, latitude, longitude, effective_date, source_api, raw
    ) AS place
    FROM checked
)
SELECT ranked.* EXCLUDE (place), CASE
    WHEN defect IS NOT NULL THEN defect
    WHEN place > 1 THEN 'superseded'
    WHEN min_price IS NULL THEN 'no_price_rule'
    WHEN price NOT BETWEEN min_price AND max_price THEN 'price_out_of_range'
END AS reason
FROM ranked LEFT JOIN price_rules USING (country_code, fuel_type)
