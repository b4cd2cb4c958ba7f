"""Exponential smoothing with window functions, running in linear time in the length of a series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weights in a block span this many orders of magnitude: well within a double's range, far beyond its precision.
_BLOCK_DIGITS = 150


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    weight: float,
    output_col: str,
) -> DataFrame:
    """Add the EWMA ``s = weight * value + (1 - weight) * previous s``, initialized with the first non-null value.

    Leading nulls stay null, and later nulls carry the previous level forward. Unrolled, the recurrence is
    a running sum of ``value / (1 - weight) ** step``. That would overflow on a long series, so the sum is
    computed in blocks, each seeded with the previous block's level. Older blocks have decayed by
    150 orders of magnitude and cannot affect the result.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}.")
    decay = f"{1 - weight!r}D"
    block_size = math.ceil(-_BLOCK_DIGITS / math.log10(1 - weight))
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    series_window = Window.partitionBy(*keys).orderBy(order)
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(*cumulative_frame)
    )
    prev_block_window = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-1, -1)

    term = f"({value}) * if(_step = 0, 1D, {weight!r}D) / pow({decay}, _offset)"
    carry = (
        F.coalesce(F.sum("_term").over(prev_block_window), F.lit(0.0))
        * (1 - weight) ** block_size
    )
    return (
        df.withColumn(
            "_step",
            F.count(F.expr(value)).over(series_window.rowsBetween(*cumulative_frame))
            - 1,
        )
        .selectExpr(
            "*", f"_step div {block_size} AS _block", f"_step % {block_size} AS _offset"
        )
        .withColumn("_term", F.expr(term))
        .withColumn(
            output_col,
            (F.sum("_term").over(block_window) + carry)
            * F.expr(f"pow({decay}, _offset)"),
        )
        .drop("_step", "_block", "_offset", "_term")
    )
