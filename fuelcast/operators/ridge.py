"""Per-group ridge regression, fitted in a single aggregation.

Each group is reduced to sufficient statistics (means and cross products) that merge across tasks, so the
fit scales to any size and number of groups. The normal equations are then solved on each group's row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import to_aliased_columns

# Gauss-Jordan elimination. The system is positive definite, so no pivoting is needed.
_SOLVE_SYSTEM_SQL = """aggregate(
    sequence(0, size(equations) - 1),
    equations,
    (system, step) -> transform(system, (line, i) -> zip_with(
        line,
        system[step],
        (own, lead) -> if(i = step, own / system[step][step], own - lead * line[step] / system[step][step])
    ))
)"""


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    prior_rows: float = 20.0,
    keep_mean: bool = True,
) -> DataFrame:
    """Fit one model per group, returning ``fitted_rows``, ``intercept`` and ``weights`` (one per feature).

    ``features`` and ``label`` are SQL expressions that must never be null. Regularization shrinks predictions
    towards zero with the weight of ``prior_rows`` pseudo-observations, which stabilizes small groups and barely
    affects large ones. If ``keep_mean`` is False, the feature means predict zero instead of the group's mean label.
    """
    num_features = len(features)
    value_columns = to_aliased_columns(
        **{f"_v{i}": f"double({value})" for i, value in enumerate([*features, label])}
    )
    means = ", ".join(f"avg(_v{i})" for i in range(num_features + 1))
    cross_products = ", ".join(
        "array("
        + ", ".join(
            f"sum(_v{min(i, j)} * _v{max(i, j)})" for j in range(num_features + 1)
        )
        + ")"
        for i in range(num_features)
    )
    covariance = "(product / fitted_rows - means[i] * means[j])"
    # The epsilon term keeps the system nonsingular when a feature is constant.
    penalty = f"{covariance} * {prior_rows!r}D / fitted_rows + 1e-10 * (1 + means[i] * means[i])"
    matrix_entry = f"{covariance} + if(i = j, {penalty}, 0D)"
    label_mean = (
        f"means[{num_features}] * fitted_rows / (fitted_rows + {prior_rows!r}D)"
        if keep_mean
        else "0D"
    )
    feature_means = f"slice(means, 1, {num_features})"
    return (
        df.select(*keys, *value_columns)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                fitted_rows="count(*)",
                means=f"array({means})",
                products=f"array({cross_products})",
            )
        )
        .selectExpr(
            "*",
            f"transform(products, (line, i) -> transform(line, (product, j) -> {matrix_entry})) equations",
        )
        .selectExpr(
            "*",
            f"transform({_SOLVE_SYSTEM_SQL}, line -> line[{num_features}]) AS weights",
        )
        .selectExpr(
            *keys,
            "fitted_rows",
            f"{label_mean} - {_weighted_sum_sql(feature_means)} AS intercept",
            "weights",
        )
    )


def ridge_prediction(features: Sequence[str]) -> Column:
    """Return the prediction for a row joined to its group's coefficients, or null if the group has no model."""
    terms = " + ".join(
        f"weights[{i}] * double({feature})" for i, feature in enumerate(features)
    )
    return F.expr(f"intercept + {terms}")


def _weighted_sum_sql(values: str) -> str:
    return f"aggregate(zip_with(weights, {values}, (w, v) -> w * v), 0D, (total, term) -> total + term)"
