"""Reconcile conflicting feeds into one price per pump and day using iterative truth discovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.operators.features import get_closing_prices
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.skew import task_count
from fuelcast.schemas import MARKET_KEYS
from fuelcast.workspace import cached, materialize

_CONSENSUS_KEYS = (*MARKET_KEYS, "station_id", "effective_date")
_FEED_KEYS = (*MARKET_KEYS, "source_api")


def compute_consensus_prices(
    observations_df: DataFrame, iterations: int = 10, epsilon: float = 0.0001
) -> DataFrame:
    """Compute each pump's daily consensus price as a weighted mean of the feeds' closing prices.

    The consensus starts as the unweighted mean. Each iteration weights every feed in a market by
    ``1 / (epsilon + MSE)``, with the MSE measured against the consensus, then recomputes the consensus. Only pump-days
    with multiple feeds indicate a feed's accuracy, so only those are iterated over; a feed with none gets weight 1.
    """
    pump_day_window = Window.partitionBy(*reversed(_CONSENSUS_KEYS))
    prices_df = get_closing_prices(observations_df, [*_CONSENSUS_KEYS, "source_api"])
    prices_df = materialize(
        prices_df.withColumn("feeds", F.count("*").over(pump_day_window))
    )
    multi_feed_df = prices_df.filter("feeds > 1").repartition(
        task_count(prices_df.sparkSession), *_CONSENSUS_KEYS
    )
    consensus_price = F.sum(F.expr("weight * price")).over(pump_day_window) / F.sum(
        "weight"
    ).over(pump_day_window)
    weights_df = None
    with cached(
        multi_feed_df.sortWithinPartitions(*reversed(_CONSENSUS_KEYS))
    ) as multi_feed_df:
        for _ in range(iterations):
            errors_df = _with_feed_weights(multi_feed_df, weights_df).withColumn(
                "error", F.col("price") - consensus_price
            )
            feed_weight = 1 / (epsilon + F.avg(F.expr("error * error")))
            weights_df = materialize(
                errors_df.groupBy(*_FEED_KEYS).agg(feed_weight.alias("weight"))
            )
    return (
        _with_feed_weights(prices_df, weights_df)
        .groupBy(*_CONSENSUS_KEYS, "feeds")
        .agg(
            *to_aliased_columns(
                claim_range="max(price) - min(price)",
                consensus_price="sum(weight * price) / sum(weight)",
                total_weight="sum(weight)",
            )
        )
    )


def _with_feed_weights(prices_df: DataFrame, weights_df: DataFrame | None) -> DataFrame:
    if weights_df is None:
        return prices_df.withColumn("weight", F.lit(1.0))
    return lookup_join(prices_df, weights_df, _FEED_KEYS).na.fill(1.0, ["weight"])
