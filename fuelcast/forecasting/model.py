"""The next-day price forecaster: gradient-boosted trees with distributed training and scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.forecasting.boosting import fit_sparse_trees
from fuelcast.forecasting.encoding import INPUT_VECTOR, SLOT_COLUMNS, Encoding, present
from fuelcast.forecasting.ensemble import build_ensemble_prediction
from fuelcast.forecasting.split import TRAINING_COLUMNS
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import create_literal_df
from fuelcast.operators.quantiles import Histogram, build_histograms
from fuelcast.schemas import (
    INTEGER,
    LABEL,
    NUMBER,
    NUMERIC_FEATURES,
    SERIES_DAY_KEYS,
    schema_of,
)

PREDICTION_COLUMN = "predicted_price"


@dataclass(frozen=True)
class ForecasterSettings:
    """Hyperparameters and training options for the forecaster."""

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.8
    seed: int = 42
    validation_share: float = 0.2
    max_bins: int = 32
    exact_medians: bool = True


# For analyses that fit several models or only need a reasonable one. Spark gives the first tree full weight,
# so a small ensemble already has most of the accuracy of a large one.
QUICK_SETTINGS = ForecasterSettings(trees=10)


class Forecaster(Transformer):
    """A fitted feature encoding and a tree ensemble that predicts the next-day price change."""

    def __init__(self, encoding: Encoding, trees: GBTRegressionModel) -> None:
        super().__init__()
        self.encoding = encoding
        self.trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", self._price.alias(PREDICTION_COLUMN))

    @cached_property
    def _price(self) -> Column:
        return F.expr(
            f"coalesce({self.encoding.filled('avg_price')}, 0D)"
        ) + build_ensemble_prediction(self.trees, self.encoding)


def fit_forecaster(
    train_df: DataFrame,
    train_row_count: int,
    settings: ForecasterSettings,
    encoding: Encoding | None = None,
) -> Forecaster:
    """Fit the imputation values, category encoding and trees on ``train_df``, which has ``train_row_count`` rows.

    Boosting minimises the squared error of tomorrow's price starting from today's, so the trees predict
    the change. If it started from zero, Spark's full-weight first tree alone would set the price level, and
    a new series with an imputed lag could get a prediction in another market's range.

    Every category in the training set has a one-hot indicator. Indicators are stored sparsely, so training
    time and memory scale only with the row count.
    """
    histograms = []
    if encoding is None:
        histograms = build_histograms(
            train_df,
            [*map(present, NUMERIC_FEATURES), f"abs({LABEL} - {present('avg_price')})"],
        )
        encoding = Encoding.learn(train_df, settings.exact_medians, histograms[:-1])
    # If no numeric value is imputed, the histograms built for the medians can be reused for the trees.
    has_no_missing_values = all(
        histogram.sizes.sum() == train_row_count for histogram in histograms
    )
    return fit_forecasters(
        train_df,
        train_row_count,
        [settings],
        encoding,
        histograms if has_no_missing_values else (),
    )[0]


def fit_forecasters(
    train_df: DataFrame,
    train_row_count: int,
    candidates: Sequence[ForecasterSettings],
    encoding: Encoding,
    histograms: Sequence[Histogram] = (),
) -> list[Forecaster]:
    """Fit a forecaster for each of ``candidates``, which must share ``max_bins``. The data is prepared only once.

    If ``build_histograms`` has already been run on the imputed numeric features and the absolute price change,
    pass the result as ``histograms``.
    """
    extra_columns = to_aliased_columns(
        change=_price_change_sql(encoding), key=f"hash({', '.join(SERIES_DAY_KEYS)})"
    )
    examples_df = encoding.slots(
        train_df.select(*TRAINING_COLUMNS), *extra_columns
    ).na.fill(0.0, list(NUMERIC_FEATURES))
    numeric_exprs = [
        f"coalesce({encoding.filled(feature)}, 0D)" for feature in NUMERIC_FEATURES
    ]
    histograms = histograms or build_histograms(
        train_df, [*numeric_exprs, f"abs({_price_change_sql(encoding)})"]
    )
    slot_columns = list(reversed(SLOT_COLUMNS.values()))
    slot_counts_df = encoding.categories.filter("feature = 'geohash'").selectExpr(
        "slot", "train_rows AS rows"
    )
    regressors = [_build_regressor(settings) for settings in candidates]
    ensembles = fit_sparse_trees(
        regressors,
        examples_df,
        train_row_count,
        slot_columns,
        NUMERIC_FEATURES,
        encoding.input_size,
        histograms,
        slot_counts_df,
    )
    return [Forecaster(encoding, trees) for trees in ensembles]


def predict(
    model: Transformer, df: DataFrame, output_column: str = PREDICTION_COLUMN
) -> DataFrame:
    """Add the model's prediction to a DataFrame with the twelve features, leaving other columns unchanged.

    Accepts any Spark ML model that adds a ``predicted_price`` or ``prediction`` column.
    """
    scored_df = model.transform(df)
    return scored_df.selectExpr(
        *df.columns,
        f"{PREDICTION_COLUMN if PREDICTION_COLUMN in scored_df.columns else 'prediction'} AS {output_column}",
    )


def compute_learning_curve(model: Forecaster, df: DataFrame) -> DataFrame:
    """Compute the RMSE on labelled data after each boosting iteration, to help choose the number of trees."""
    ensemble = model.trees
    losses = ensemble.evaluateEachIteration(
        _build_training_examples(model.encoding, df), "squared"
    )
    curve = [
        (iteration, tree.depth, tree.numNodes, math.sqrt(loss))
        for iteration, (tree, loss) in enumerate(zip(ensemble.trees, losses), start=1)
    ]
    return create_literal_df(
        df.sparkSession,
        curve,
        schema_of(tree=INTEGER, depth=INTEGER, nodes=INTEGER, rmse=NUMBER),
    )


def _build_regressor(settings: ForecasterSettings) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=INPUT_VECTOR,
        labelCol="change",
        predictionCol="predicted_change",
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
        maxBins=settings.max_bins,
    )


def _price_change_sql(encoding: Encoding) -> str:
    return f"{LABEL} - {encoding.filled('avg_price')}"


def _build_training_examples(encoding: Encoding, df: DataFrame) -> DataFrame:
    return encoding.with_vector(df).selectExpr(
        *SERIES_DAY_KEYS, INPUT_VECTOR, f"{_price_change_sql(encoding)} AS change"
    )
