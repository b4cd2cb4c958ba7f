"""Registry of built-in queries, keyed by name for the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting import queries as forecasting
from fuelcast.forecasting import steps
from fuelcast.markets import queries as markets
from fuelcast.operators import queries as operators
from fuelcast.plans import queries as plans
from fuelcast.quality import queries as quality
from fuelcast.sources import queries as sources
from fuelcast.streaming import queries as streaming

# Every public function defined in these modules takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        plans,
        sources,
        quality,
        markets,
        forecasting,
        streaming,
        operators,
        steps,
    )
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
}
