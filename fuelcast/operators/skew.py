"""Detection of hot keys, whose groups are too large for a single task.

A single station, series or placeholder event ID can account for a third of a table. Operators use this
module to find skewed groups and distribute them across tasks; all other groups use the cheaper standard plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_SETTING = "spark.fuelcast.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Hot keys are capped at this number or two per task, whichever is larger. The n-th largest group holds at most
# 1/n of the table, so any group beyond the cap is less than half of an average task's load.
_LARGEST_GROUPS = 10_000
# Expected sample count for a group at the threshold, enough to estimate its size within a few tens of percent.
_SAMPLES_PER_HOT_KEY = 100


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches oversized groups, or None if there are none.

    Group sizes are estimated from a sample, which only determines which of two exact plans a group uses.
    The predicate is never null, so it and its negation split any table with these columns without losing rows.
    """
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_groups = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(F.expr(f"{key_hash} AS fingerprint"))
        .count()
        .filter(f"count > {threshold * fraction}")
        .orderBy(F.desc("count"))
        .take(max(_LARGEST_GROUPS, 2 * task_count(df.sparkSession)))
    )
    if not hot_groups:
        return None
    return F.expr(
        f"{key_hash} IN ({', '.join(f'{group.fingerprint}L' for group in hot_groups)})"
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use when Spark cannot estimate the workload in advance."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
