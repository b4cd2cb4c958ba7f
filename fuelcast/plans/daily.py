"""Daily pipeline from raw JSON files to next-day price forecasts."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting.model import ForecasterSettings
from fuelcast.plans.jobs import build_gold, build_silver, score_latest, train_model
from fuelcast.sources.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lakehouse:
    """Storage paths for the daily pipeline's input, output tables, models and run records."""

    bronze: str
    silver: str
    gold: str
    models: str
    predictions: str
    runs: str

    @classmethod
    def under(cls, root: str) -> "Lakehouse":
        """Return the default layout, with one directory per layer under ``root``."""
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))


def run_daily(
    spark: SparkSession,
    lakehouse: Lakehouse,
    run_id: str | None = None,
    rules: DataFrame | None = None,
    settings: ForecasterSettings = ForecasterSettings(),
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> dict[str, dict]:
    """Run the curation, feature, training and scoring stages in order, stopping at the first failure.

    Each stage writes a record (quality counts, row counts, or model and metrics) under ``runs/<run_id>``.
    The records are returned keyed by stage name. Rerunning with the same ``run_id`` skips completed stages.
    ``partition_by`` applies to the silver and gold tables.
    """
    run_dir = Folder(spark, f"{lakehouse.runs}/{run_id or uuid.uuid4().hex}")
    log.info("Recording this run in %s", run_dir.path)
    results: dict[str, dict] = {}

    def curation() -> dict:
        summary = build_silver(
            spark,
            lakehouse.bronze,
            lakehouse.silver,
            "json",
            table_format,
            rules,
            partition_by=partition_by,
        )
        return asdict(summary)

    def features() -> dict:
        return {
            "gold_rows": build_gold(
                spark,
                lakehouse.silver,
                lakehouse.gold,
                table_format,
                table_format,
                partition_by,
            )
        }

    def training() -> dict:
        return asdict(
            train_model(
                spark, lakehouse.gold, lakehouse.models, table_format, settings
            ).saved
        )

    def scoring() -> dict:
        model_uri = results["training"]["uri"]
        return {
            "forecasts": score_latest(
                spark,
                lakehouse.gold,
                lakehouse.predictions,
                model_uri,
                table_format,
                table_format,
            )
        }

    for stage in (curation, features, training, scoring):
        results[stage.__name__] = _run_stage_once(run_dir, stage)
    return results


def _run_stage_once(run_dir: Folder, stage: Callable[[], dict]) -> dict:
    filename = f"{stage.__name__}.json"
    record = run_dir.read_record(filename)
    if record is None:
        record = stage()
        run_dir.write_record(filename, record)
    else:
        log.info(
            "Skipping %s, which %s records as done", stage.__name__, run_dir / filename
        )
    return record
