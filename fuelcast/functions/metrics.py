"""Aggregate expressions for forecast error metrics. Rows with a null actual value are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences in mean price below this threshold are treated as floating-point noise.
PRICE_TOLERANCE = 1e-6


def mae(predicted: str, actual: str) -> Column:
    """Compute the mean absolute error."""
    return F.expr(f"avg(abs({predicted} - {actual}))")


def rmse(predicted: str, actual: str) -> Column:
    """Compute the root mean squared error."""
    return F.expr(f"sqrt({_mean_squared_error(predicted, actual)})")


def r2(predicted: str, actual: str) -> Column:
    """Compute R-squared. For constant actuals, return 1 if the predictions match within tolerance, otherwise 0."""
    mse_sql = _mean_squared_error(predicted, actual)
    return F.expr(f"""CASE
            WHEN sqrt(var_pop({actual})) >= {PRICE_TOLERANCE} THEN 1 - {mse_sql} / var_pop({actual})
            ELSE double(sqrt({mse_sql}) < {PRICE_TOLERANCE})
        END""")


def _mean_squared_error(predicted: str, actual: str) -> str:
    return f"avg(pow({predicted} - {actual}, 2))"
