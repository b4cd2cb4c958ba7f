"""A separate next-day model for each market (country and fuel), all fitted at once.

Each model is linear in the eight numeric features, with additive effects for brand and geohash. It is
regularized towards the no-change forecast, which keeps the models of small markets stable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.forecasting.model import PREDICTION_COLUMN
from fuelcast.forecasting.split import MINIMUM_TRAINING_ROWS
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.metrics import rmse
from fuelcast.operators.joins import lookup_join
from fuelcast.operators.ridge import fit_ridge, ridge_prediction
from fuelcast.schemas import LABEL, MARKET_KEYS, SERIES_DAY_KEYS
from fuelcast.sources.tables import read_table, overwrite_and_reload
from fuelcast.workspace import materialize

# Other prices are expressed as differences from today's price, because the raw levels are nearly collinear.
_INPUT_EXPRESSIONS = (
    "avg_price",
    "moving_avg_7d - avg_price",
    "moving_avg_30d - avg_price",
    "volatility_7d",
    "coalesce(lag_1d_price - avg_price, 0)",
    "stations_count",
    "day_of_week",
    "is_weekend",
)
_EFFECT_FEATURES = ("brand", "geohash")
# A category's effect is its mean residual, shrunk as if it had this many extra rows with zero residual.
_EFFECT_PRIOR_ROWS = 200


@dataclass(frozen=True)
class MarketModels:
    """Models stored as tables: one row of ``weights`` per market and one ``effects`` table per categorical feature."""

    weights: DataFrame
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> "MarketModels":
        """Fit one model per market and save the tables under ``path``."""
        weights_df = fit_ridge(
            train_df, MARKET_KEYS, _INPUT_EXPRESSIONS, f"{LABEL} - avg_price"
        )
        # A market with too few rows keeps its row count but gets no model.
        has_enough_rows = F.col("fitted_rows") >= MINIMUM_TRAINING_ROWS
        weights_df = weights_df.withColumns(
            {
                name: F.when(has_enough_rows, F.col(name))
                for name in ("intercept", "weights")
            }
        )
        models = cls(overwrite_and_reload(weights_df, f"{path}/weights"), {})
        for feature in _EFFECT_FEATURES:
            effect_sql = f"sum({LABEL} - {PREDICTION_COLUMN}) / (count(*) + {_EFFECT_PRIOR_ROWS})"
            scored_df = models.predict(train_df).filter(
                F.col("train_rows") >= MINIMUM_TRAINING_ROWS
            )
            effects_df = overwrite_and_reload(
                scored_df.groupBy(*MARKET_KEYS, feature).agg(
                    *to_aliased_columns(effect=effect_sql)
                ),
                f"{path}/{feature}",
            )
            models = cls(models.weights, {**models.effects, feature: effects_df})
        return models

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MarketModels":
        """Load models saved by ``fit``."""
        effects = {
            feature: read_table(spark, f"{path}/{feature}")
            for feature in _EFFECT_FEATURES
        }
        return cls(read_table(spark, f"{path}/weights"), effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the market's ``train_rows`` and the prediction, falling back to today's price if it has no model."""
        scored_df = lookup_join(df, self.weights, MARKET_KEYS).withColumn(
            "change", ridge_prediction(_INPUT_EXPRESSIONS)
        )
        for feature, effects_df in self.effects.items():
            scored_df = lookup_join(scored_df, effects_df, [*MARKET_KEYS, feature])
            scored_df = scored_df.withColumn(
                "change", F.expr("change + coalesce(effect, 0)")
            ).drop("effect")
        return scored_df.selectExpr(
            *df.columns,
            "coalesce(fitted_rows, 0) AS train_rows",
            f"avg_price + coalesce(change, 0) AS {PREDICTION_COLUMN}",
        )

    def validation_report(self, validation_df: DataFrame) -> DataFrame:
        """Return each row's label and prediction, along with its market's RMSE."""
        scored_df = materialize(
            self.predict(validation_df).select(
                *SERIES_DAY_KEYS, "train_rows", LABEL, PREDICTION_COLUMN
            )
        )
        market_rmse_df = scored_df.groupBy(*MARKET_KEYS).agg(
            *to_aliased_columns(market_rmse=rmse(PREDICTION_COLUMN, LABEL))
        )
        return lookup_join(scored_df, materialize(market_rmse_df), MARKET_KEYS)
