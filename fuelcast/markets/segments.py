"""K-means segmentation of price series by relative price, volatility and frequency of price changes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.concurrency import fit_concurrently
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.metrics import PRICE_TOLERANCE
from fuelcast.operators.joins import lookup_join
from fuelcast.schemas import MARKET_KEYS, SERIES_KEYS, SERIES_DAY_KEYS
from fuelcast.workspace import cached, materialize

SEGMENT_FEATURES = ("relative_price", "change_stddev", "move_share")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def build_segment_features(gold_df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute the market-relative price, volatility and price change frequency of each series with enough rows."""
    market_day_keys = ["effective_date", *MARKET_KEYS]
    daily_df = materialize(
        gold_df.selectExpr(
            *SERIES_DAY_KEYS, "avg_price", "avg_price / lag_1d_price - 1 AS change"
        )
    )
    market_avg_df = materialize(
        daily_df.groupBy(*market_day_keys).agg(
            *to_aliased_columns(level="avg(avg_price)")
        )
    )
    return (
        lookup_join(daily_df, market_avg_df, market_day_keys)
        .groupBy(*SERIES_KEYS)
        .agg(
            *to_aliased_columns(
                rows="count(*)",
                relative_price="avg(avg_price / level)",
                change_stddev="stddev_pop(change)",
                move_share=f"avg(double(abs(change) > {PRICE_TOLERANCE}))",
            )
        )
        .filter(F.col("rows") >= max(min_rows, 2))
        .drop("rows")
    )


def with_segment(
    features_df: DataFrame, num_segments: int = 4, num_inits: int = 4, seed: int = 42
) -> DataFrame:
    """Add each series' k-means cluster on the standardized features, using the lowest-cost of ``num_inits`` fits."""
    features_df = materialize(features_df)
    stats_df = features_df.selectExpr(
        "count(*)", *(f"array(avg({c}), stddev_pop({c}))" for c in SEGMENT_FEATURES)
    )
    series_count, *moments = stats_df.first()
    if not series_count:
        return features_df.withColumn("segment", F.lit(0))
    standardized = [
        (F.col(feature) - mean) / stddev if stddev > _CONSTANT_TOLERANCE else F.lit(0.0)
        for feature, (mean, stddev) in zip(SEGMENT_FEATURES, moments)
    ]
    assembled_df = features_df.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )

    with cached(assembled_df.select("features")) as train_df:

        def fit_kmeans(run: int) -> KMeansModel:
            return KMeans(
                k=num_segments, predictionCol="segment", maxIter=100, seed=seed + run
            ).fit(train_df)

        models = fit_concurrently(
            features_df.sparkSession, fit_kmeans, range(num_inits)
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembled_df).drop("features")
