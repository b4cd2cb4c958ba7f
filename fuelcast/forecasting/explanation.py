"""Global feature importance and per-forecast explanations.

Both are computed by scoring perturbed copies of the input rows, so they are model-agnostic.
"""

import math
import random
from collections import defaultdict

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.forecasting.model import PREDICTION_COLUMN, predict
from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.literals import sql_literal
from fuelcast.functions.metrics import rmse
from fuelcast.operators.skew import task_count
from fuelcast.schemas import FEATURES, LABEL, SERIES_DAY_KEYS

_ROWS_PER_PERMUTATION_GROUP = 1_000


def compute_permutation_importance(
    model: Transformer, df: DataFrame, row_count: int, seed: int = 42
) -> DataFrame:
    """Rank features by the increase in RMSE on the labelled ``df`` when each one is permuted.

    Rows are hashed into random groups, and values are shifted cyclically by one row within each group.
    This uses every value exactly once and lets any row receive it, without a global sort.
    """
    row_hash = F.xxhash64(F.lit(seed), *SERIES_DAY_KEYS)
    bucketed_df = df.withColumn(
        "hand",
        F.pmod(row_hash, F.lit(math.ceil(row_count / _ROWS_PER_PERMUTATION_GROUP))),
    )
    group_window = Window.partitionBy("hand").orderBy(row_hash)
    feature_struct = F.struct(*FEATURES)
    donor_features = F.coalesce(
        F.lead(feature_struct).over(group_window),
        F.first(feature_struct).over(group_window),
    )
    with_donor_df = bucketed_df.repartition(
        task_count(df.sparkSession), "hand"
    ).withColumn("donor", donor_features)

    # A null feature marks the unpermuted baseline copy.
    permuted_df = with_donor_df.withColumn(
        "feature", F.explode(F.lit([None, *FEATURES]))
    ).select(
        "feature",
        LABEL,
        *to_aliased_columns(
            **{
                name: f"if(feature = '{name}', donor.{name}, {name})"
                for name in FEATURES
            }
        ),
    )
    errors_df = (
        predict(model, permuted_df)
        .groupBy("feature")
        .agg(
            *to_aliased_columns(
                validation_rows="count(*)", shuffled_rmse=rmse(PREDICTION_COLUMN, LABEL)
            )
        )
    )
    all_features_window = Window.partitionBy("validation_rows")
    return (
        errors_df.withColumn(
            "base_rmse",
            F.max(F.expr("if(feature IS NULL, shuffled_rmse, NULL)")).over(
                all_features_window
            ),
        )
        .filter("feature IS NOT NULL")
        .selectExpr(
            "feature",
            "validation_rows",
            "base_rmse",
            "shuffled_rmse",
            "shuffled_rmse - base_rmse importance",
        )
        .withColumn(
            "importance_rank",
            F.row_number().over(
                all_features_window.orderBy(F.desc("importance"), "feature")
            ),
        )
    )


def explain_forecasts(
    model: Transformer, df: DataFrame, num_permutations: int = 4, seed: int = 42
) -> DataFrame:
    """Decompose each gold row's forecast into a base value and one contribution per feature.

    The base value is the forecast with every feature missing, that is, imputed by the model. Features are
    then unmasked one at a time, and each one's marginal contribution is averaged over ``num_permutations``
    random permutations and their reverses, giving a sampled Shapley value (Strumbelj and Kononenko, 2014).
    The base value and contributions sum exactly to the forecast. Returns one row per forecast and feature.
    """
    shapley_weights = _compute_shapley_weights(num_permutations, seed)
    original_columns = {f"own_{name}": name for name in ("effective_date", *FEATURES)}
    masked_columns = {
        name: f"if(bit_get(revealed, {i}) = 1, own_{name}, NULL)"
        for i, name in enumerate(FEATURES)
    }
    masks = sorted(
        {mask for weights_by_mask in shapley_weights for mask in weights_by_mask}
    )
    # Each row explodes into dozens of copies, so keep only scalar columns and look up weights by index.
    masked_df = (
        df.select(*to_aliased_columns(**original_columns))
        .repartition(
            task_count(df.sparkSession), *(f"own_{key}" for key in SERIES_DAY_KEYS)
        )
        .select(*original_columns, F.posexplode(F.lit(masks)).alias("copy", "revealed"))
        .select(*original_columns, "copy", *to_aliased_columns(**masked_columns))
    )

    contribution_exprs = []
    for name, weights_by_mask in zip(FEATURES, shapley_weights):
        weights_sql = ", ".join(
            sql_literal(weights_by_mask.get(mask)) for mask in masks
        )
        contribution_exprs.append(
            f"""named_struct(
                'feature', '{name}',
                'feature_value', string(own_{name}),
                'contribution', sum({PREDICTION_COLUMN} * array({weights_sql})[copy]))"""
        )
    return (
        predict(model, masked_df)
        .groupBy(*original_columns)
        .agg(
            *to_aliased_columns(
                predicted_price_next_day=f"max({PREDICTION_COLUMN}) FILTER (WHERE copy = {len(masks) - 1})",
                base_value=f"max({PREDICTION_COLUMN}) FILTER (WHERE copy = 0)",
                parts=f"array({', '.join(contribution_exprs)})",
            )
        )
        .selectExpr(
            *(f"own_{key} AS {key}" for key in SERIES_DAY_KEYS),
            "date_add(own_effective_date, 1) AS prediction_for_date",
            "predicted_price_next_day",
            "base_value",
            "inline(parts)",
        )
    )


def _compute_shapley_weights(
    num_permutations: int, seed: int
) -> list[dict[int, float]]:
    """Return, for each feature, the weight of every coalition's prediction, keyed by the coalition's bit mask."""
    rng = random.Random(seed)
    weights: list[dict[int, float]] = [defaultdict(float) for _ in FEATURES]
    for _ in range(num_permutations):
        permutation = rng.sample(range(len(FEATURES)), len(FEATURES))
        for feature_order in (permutation, reversed(permutation)):
            mask = 0
            for feature in feature_order:
                weights[feature][mask] -= 0.5 / num_permutations
                mask |= 1 << feature
                weights[feature][mask] += 0.5 / num_permutations
    return weights
