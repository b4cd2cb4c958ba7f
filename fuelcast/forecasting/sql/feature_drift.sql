-- uses: training_split
WITH numbers AS (
    SELECT split_name, COLUMNS(
        * EXCLUDE (effective_date, country_code, fuel_type, brand, geohash, target_next_day_price, split_name)
    )::DOUBLE
    FROM training_split
), ranged AS (
    SELECT *,
        min(if(split_name = 'train', x, NULL)) OVER (PARTITION BY feature) AS lo,
        max(if(split_name = 'train', x, NULL)) OVER (PARTITION BY feature) AS hi
    FROM numbers UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE split_name)))
), binned AS (
    SELECT feature, split_name,
        if(hi - lo < 1e-6, 0, least(greatest(floor(10 * (x - lo) / (hi - lo) + 1e-6), 0), 9))::INT::VARCHAR AS bin
    FROM ranged
    UNION ALL
    SELECT feature, split_name, bin
    FROM training_split UNPIVOT INCLUDE NULLS (bin FOR feature IN (country_code, fuel_type, brand, geohash))
), counted AS (
    SELECT feature, count(*) FILTER (split_name = 'train') AS early, count(*) FILTER (split_name != 'train') AS late
    FROM binned
    GROUP BY feature, bin
), shares AS (
    SELECT *,
        (early + 0.5) / sum(early + 0.5) OVER (PARTITION BY feature) AS t,
        (late + 0.5) / sum(late + 0.5) OVER (PARTITION BY feature) AS v
    FROM counted
)
SELECT
    feature, count(*) AS bins,
    sum((v - t) * ln(v / t)) AS stability_index,
    sum(if(early = 0, late, 0))::BIGINT AS unseen_rows
FROM shares
GROUP BY feature
