"""Null-safe joins that scale to large inputs on either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from fuelcast.operators.skew import detect_hot_keys

BROADCAST_BYTES_SETTING = "spark.fuelcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# The Bloom filter has at most 2 ** 21 64-bit words, giving a 1% false positive rate at ten million keys.
_FILTER_WORD_BITS = 21


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The result keeps the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes_sql = " + ".join(_field_bytes_sql(field) for field in df.schema)
    (table_bytes,) = df.selectExpr(f"sum(8L + {row_bytes_sql})").first()
    return (table_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized DataFrame if it is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, handling key skew in ``rows``.

    A lookup table within the broadcast threshold is broadcast in full. Otherwise only its hot keys are broadcast,
    which avoids shuffling the skewed rows, and the rest use a shuffle join. ``lookup_df`` is read more
    than once, so pass a stored or materialized DataFrame.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    is_hot = None if rows.isStreaming else detect_hot_keys(rows, keys)
    if is_hot is None:
        return null_safe_join(rows, lookup_df, keys, how)
    hot_joined_df = null_safe_join(
        rows.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return null_safe_join(rows.filter(~is_hot), lookup_df, keys, how).unionByName(
        hot_joined_df
    )


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows``, without shuffling them, to those whose ``keys`` occur in ``keys_df`` plus a few false positives.

    The Bloom filter has one row per non-zero word, so its broadcast size is bounded however large ``keys_df`` is.
    """
    return _join_bloom_filter(rows, keys_df, keys, "left_semi")


def anti_join(
    rows: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    onwards: str | None = None,
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Return exactly the ``rows`` whose ``keys`` are not in ``exclude_df``. Both inputs may be read more than once.

    ``onwards`` names a key that is matched as an inclusive lower bound, so later values are excluded too.
    The other keys must then be unique in ``exclude_df``.

    If ``exclude_df`` is too large to broadcast, only the rows that match a Bloom filter are shuffled for the join,
    which takes a second scan. If the caller will group by some of the keys anyway, pass them as ``grouped_by``:
    the rows are then scanned once and the anti join shares that shuffle.
    """
    exclude_df = exclude_df.select(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    join_keys = [key for key in keys if key != onwards]

    def drop_matches(candidates_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if onwards is None:
            return null_safe_join(candidates_df, right_df, join_keys, "left_anti")
        joined_df = null_safe_join(
            candidates_df,
            right_df.withColumnRenamed(onwards, "_start"),
            join_keys,
            "left",
        )
        return joined_df.filter(f"({onwards} >= _start) IS NOT TRUE").drop("_start")

    if fits_broadcast(exclude_df):
        return drop_matches(rows, F.broadcast(exclude_df))
    if grouped_by and onwards is None:
        return _partitioned_anti_join(rows, exclude_df, keys, grouped_by)
    unmatched_df = drop_matches(
        bloom_prefilter(rows, exclude_df, join_keys), exclude_df
    )
    return _join_bloom_filter(rows, exclude_df, join_keys, "left_anti").unionByName(
        unmatched_df
    )


def _partitioned_anti_join(
    rows: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
) -> DataFrame:
    """Run an anti join whose result is partitioned by ``partition_keys`` and sorted by those, then the other keys."""
    union_df = rows.unionByName(
        exclude_df.withColumn("_unwanted", F.lit(True)), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*dict.fromkeys([*partition_keys, *keys]))
    flagged_df = union_df.repartition(*partition_keys).withColumn(
        "_unwanted", F.max("_unwanted").over(key_window)
    )
    return flagged_df.filter("_unwanted IS NULL").drop("_unwanted")


def _join_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _FILTER_WORD_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * probe}) & 63))"
        for probe in range(3)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(string({field.name})), 0)"
