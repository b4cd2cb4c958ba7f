WITH dated AS (
    SELECT *, max(effective_date) OVER pump AS last_report_date, min(effective_date) OVER pump AS first_date,
        last_report_date - effective_date < 28 AS recent
    FROM observations
    WHERE station_id IS NOT NULL
    WINDOW pump AS (PARTITION BY station_id, fuel_type)
), reported AS (
    -- Among equally frequent values, mode() takes the first.
    SELECT station_id, fuel_type, last_report_date,
        count(DISTINCT effective_date) AS reported_days,
        avg(price) FILTER (effective_date = first_date) AS first_price,
        mode(country_code ORDER BY country_code) FILTER (recent) AS country_code,
        mode(region_code ORDER BY region_code) FILTER (recent) AS region_code,
        mode(city ORDER BY city) FILTER (recent) AS city,
        mode(brand ORDER BY brand) FILTER (recent) AS brand,
        mode(currency ORDER BY currency) FILTER (recent) AS currency,
        mode(tax_percent ORDER BY tax_percent) FILTER (recent AND NOT isnan(tax_percent)) AS tax_percent,
        mode([latitude, longitude] ORDER BY latitude, longitude)
            FILTER (recent AND abs(latitude) <= 90 AND abs(longitude) <= 180) AS place
    FROM dated
    GROUP BY station_id, fuel_type, last_report_date
), revised AS (
    SELECT station_id, fuel_type,
        coalesce(r.country_code, p.country_code) AS country_code,
        coalesce(r.region_code, p.region_code) AS region_code,
        coalesce(r.city, p.city) AS city,
        coalesce(r.brand, p.brand) AS brand,
        coalesce(r.currency, p.currency) AS currency,
        coalesce(place[1], p.latitude) AS latitude,
        coalesce(place[2], p.longitude) AS longitude,
        coalesce(base_price, first_price) AS base_price,
        coalesce(r.tax_percent, p.tax_percent) AS tax_percent,
        last_report_date,
        p.station_id IS NOT NULL AS listed,
        (p.country_code, p.region_code, p.city, p.brand, p.currency, p.latitude, p.longitude, p.tax_percent) AS earlier
    FROM station_profiles p FULL JOIN reported r USING (station_id, fuel_type)
    WHERE listed OR reported_days >= 3
)
SELECT * EXCLUDE (listed, earlier),
    CASE
        WHEN NOT listed THEN 'added'
        WHEN earlier IS DISTINCT FROM
            (country_code, region_code, city, brand, currency, latitude, longitude, tax_percent) THEN 'updated'
        ELSE 'kept'
    END AS change_type
FROM revised
