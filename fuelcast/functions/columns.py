"""Helper for building lists of aliased columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str | Column) -> list[Column]:
    """Convert ``name=expression`` pairs to aliased columns. Strings are parsed as Spark SQL."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
