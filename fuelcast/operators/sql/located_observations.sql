-- Observations with their geohash of five characters and of six, interleaved bit by bit.
WITH indexed AS (
    SELECT *,
        least(greatest(ceil(longitude / (360 / 32768)) + 16383, 0), 32767)::BIGINT AS x,
        least(greatest(ceil(latitude / (180 / 32768)) + 16383, 0), 32767)::BIGINT AS y
    FROM observations
), interleaved AS (
    SELECT *, list_sum([((x >> i) % 2 * 2 + (y >> i) % 2) << (2 * i) FOR i IN range(15)])::BIGINT AS bits
    FROM indexed
)
SELECT *,
    array_to_string(
        [substr('0123456789bcdefghjkmnpqrstuvwxyz', (bits >> (25 - 5 * i)) % 32 + 1, 1) FOR i IN range(6)], ''
    ) AS fine_geohash,
    fine_geohash[:5] AS geohash
FROM interleaved
