"""Distributed prefix sums over a whole table or arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize


def with_prefix_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output: str,
) -> DataFrame:
    """Add an ``output`` column with the exclusive prefix sum of ``value`` within each group, starting at zero.

    Rows are range-partitioned evenly by group and ascending ``order_by``, regardless of group size. Each
    partition is summed in its own task and offset by the group's total from preceding partitions. Null is a
    valid key and sorts first. ``df`` is read twice, so pass a stored or materialized table.
    """
    num_partitions = task_count(df.sparkSession)
    packed_rows = df.select(
        F.struct("*").alias("row"),
        F.struct(F.lit(0), *group_keys).alias("group"),
        F.struct(*order_by).alias("order"),
        value.alias("value"),
    )
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    partitioned_rows = materialize(
        packed_rows.repartitionByRange(num_partitions, "group", "order").withColumn(
            "slice", F.spark_partition_id()
        )
    )

    preceding_partitions = (
        Window.partitionBy("group")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    partition_offsets = (
        partitioned_rows.groupBy("slice", "group")
        .agg(F.sum("value").alias("total"))
        .select(
            "slice", "group", F.sum("total").over(preceding_partitions).alias("carry")
        )
        .filter("carry IS NOT NULL")
    )
    preceding_rows = (
        Window.partitionBy("slice", "group")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.coalesce("carry", F.lit(0)) + F.coalesce(
        F.sum("value").over(preceding_rows), F.lit(0)
    )
    return (
        partitioned_rows.repartitionById(num_partitions, "slice")
        .join(F.broadcast(partition_offsets), ["slice", "group"], "left")
        .select(F.col("row").withField(output, prefix_sum).alias("row"))
        .select("row.*")
    )
