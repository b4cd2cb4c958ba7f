"""Helpers for computing results on narrow tables and joining them back to the wide rows.

Text accounts for most of a corpus's size, so operators shuffle only keys and numbers. A row key hashes the
content as well as the id, which distinguishes rows with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.joins import lookup_join

_UNIFORM_BUCKETS = 2**40


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def hash_columns(*columns: str) -> Column:
    """Return a null-safe 16-byte hash of ``columns``."""
    values = [part for name in columns for part in (F.isnull(name), F.col(name))]
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(salt), *values)), 16, "0")
                for salt in range(2)
            )
        )
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_UNIFORM_BUCKETS))
        / _UNIFORM_BUCKETS
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it is not a substring of any lower-cased column name in ``df``."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` on ``key``, adding its ``fact`` column as ``output_col``. Lookup keys must be unique."""
    key_col = make_unique_column_name(df, "row_key")
    aliased_lookup = lookup_df.select(
        F.col("key").alias(key_col), F.col("fact").alias(output_col)
    )
    return lookup_join(
        df.withColumn(key_col, key), aliased_lookup, [key_col], how
    ).drop(key_col)


def select_one_per_key(
    df: DataFrame, key: Column, selected_keys: DataFrame, output_col: str
) -> DataFrame:
    """Return exactly one row per ``key`` in ``selected_keys``, adding its ``fact`` column as ``output_col``.

    The ``repeats`` column of ``selected_keys`` holds the row count per key, so only rows with duplicate keys
    are shuffled for deduplication.
    """
    unique_rows = join_lookup(
        df, key, selected_keys.filter("repeats = 1"), output_col, "inner"
    )
    duplicate_keys = selected_keys.filter("repeats > 1")
    if duplicate_keys.isEmpty():
        return unique_rows
    key_col = make_unique_column_name(df, "row_key")
    deduplicated = (
        join_lookup(df, key, duplicate_keys, output_col, "inner")
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
    )
    return unique_rows.union(deduplicated.drop(key_col))
