"""Model persistence, either in standalone directories or in a versioned registry with stages.

    <model>/trees              fitted Spark ML ensemble
    <model>/categories         training categories and their feature vector indices
    <model>/examples           five example input rows
    <model>/card.json          run ID, settings, metrics, imputation values, features and schemas
    <registry>/3               model version 3
    <registry>/stages/7.json   snapshot of all stage assignments after the seventh transition

A model URI is either a directory path or ``<registry>/<stage>``, which resolves to the latest version in that stage.
Files are never overwritten. The model card is written last and acts as the commit marker.
"""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from fuelcast.concurrency import run_concurrently
from fuelcast.errors import ConfigurationError
from fuelcast.forecasting.encoding import CATEGORY_SCHEMA, Encoding
from fuelcast.forecasting.model import PREDICTION_COLUMN, Forecaster, ForecasterSettings
from fuelcast.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMBER,
    NUMERIC_FEATURES,
    SERIES_DAY_KEYS,
    schema_of,
)
from fuelcast.sources.files import Folder

STAGING, PRODUCTION, ARCHIVED = STAGES = ("Staging", "Production", "Archived")

_EXAMPLE_ROWS = 5


@dataclass(frozen=True)
class ModelVersion:
    """Location and metrics of a saved model. ``version`` is None for unregistered models."""

    uri: str
    version: int | None
    run_id: str
    metrics: dict[str, float]


@dataclass(frozen=True)
class LoadedModel:
    """A loaded pipeline and the resolved URI of its exact version."""

    uri: str
    pipeline: Transformer


class ModelRegistry:
    """Version registry for one model. Supports a single writer; conflicting writes fail instead of overwriting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._changes = Folder(spark, self._root / "stages")

    def register(
        self,
        forecaster: Forecaster,
        train_df: DataFrame,
        settings: ForecasterSettings,
        metrics: Mapping[str, float],
        stage: str | None = STAGING,
    ) -> ModelVersion:
        """Save a model under the next version number and assign it to ``stage``, if any."""
        version = 1 + max(
            (int(name) for name in self._root.names() if name.isdigit()), default=0
        )
        model_version = save_model(
            forecaster, self._root / str(version), train_df, settings, metrics, version
        )
        if stage is not None:
            self.set_stage(version, stage)
        return model_version

    def card(self, version: int) -> dict:
        """Return the model card for a version."""
        card = self._root.read_record(f"{version}/card.json")
        if card is None:
            raise ConfigurationError(
                f"{self._root.path} has no model version {version}."
            )
        return card

    def stages(self) -> dict[int, str]:
        """Return the current stage assignments, keyed by version."""
        snapshot = self._changes.read_record(f"{self._last_change()}.json") or {}
        return {int(version): stage for version, stage in snapshot.items()}

    def set_stage(self, version: int, stage: str) -> None:
        """Transition a version to a stage. Promotion to production archives the previous production version."""
        validate_stage(stage)
        self.card(version)
        stages = self.stages()
        if stage == PRODUCTION:
            stages = {
                v: ARCHIVED if current_stage == PRODUCTION else current_stage
                for v, current_stage in stages.items()
            }
        self._changes.write_record(
            f"{self._last_change() + 1}.json", {**stages, version: stage}
        )

    def versions(self) -> list[int]:
        """Return the fully saved versions in ascending order."""
        version_numbers = sorted(
            int(name) for name in self._root.names() if name.isdigit()
        )
        return [
            version
            for version in version_numbers
            if self._root.read_record(f"{version}/card.json") is not None
        ]

    def newest_in(self, stage: str) -> int:
        """Return the latest version in a stage, or raise ``ConfigurationError`` if there is none."""
        matching_versions = [
            version
            for version, current_stage in self.stages().items()
            if current_stage == stage
        ]
        if not matching_versions:
            raise ConfigurationError(
                f"{self._root.path} has no model in stage {stage!r}."
            )
        return max(matching_versions)

    def load(self, version_or_stage: str) -> LoadedModel:
        """Load a version by number, or the latest version in a stage."""
        version = (
            int(version_or_stage)
            if version_or_stage.isdigit()
            else self.newest_in(version_or_stage)
        )
        return _load_forecaster(
            self._spark, self._root / str(version), self.card(version)
        )

    def _last_change(self) -> int:
        stems = (name.removesuffix(".json") for name in self._changes.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)


def validate_stage(stage: str) -> None:
    """Raise ``ConfigurationError`` if the stage name is unknown."""
    if stage not in STAGES:
        raise ConfigurationError(
            f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}."
        )


def save_model(
    forecaster: Forecaster,
    path: str,
    train_df: DataFrame,
    settings: ForecasterSettings,
    metrics: Mapping[str, float],
    version: int | None = None,
) -> ModelVersion:
    """Save a model with its encoding, input examples and model card. ``path`` must not already contain a model."""
    folder = Folder(train_df.sparkSession, path)
    model_version = ModelVersion(folder.path, version, uuid.uuid4().hex, dict(metrics))
    examples_df = (
        train_df.orderBy(*SERIES_DAY_KEYS).limit(_EXAMPLE_ROWS).select(*FEATURES)
    )
    run_concurrently(
        train_df.sparkSession,
        lambda: forecaster.trees.save(folder / "trees"),
        lambda: forecaster.encoding.categories.write.parquet(folder / "categories"),
        lambda: examples_df.write.parquet(folder / "examples"),
    )
    card = {
        **asdict(model_version),
        "settings": asdict(settings),
        "fills": forecaster.encoding.fills,
        "input_size": forecaster.encoding.input_size,
        "features": FEATURES,
        "category_features": CATEGORICAL_FEATURES,
        "number_features": NUMERIC_FEATURES,
        "input_schema": examples_df.schema.jsonValue(),
        "output_schema": schema_of(**{PREDICTION_COLUMN: NUMBER}).jsonValue(),
    }
    folder.write_record("card.json", card)
    return model_version


def load_model(spark: SparkSession, model_uri: str) -> LoadedModel:
    """Load a model from ``<registry>/<stage>`` or a directory written by ``save_model`` or ``PipelineModel.save``."""
    folder = Folder(spark, model_uri)
    if (card := folder.read_record("card.json")) is not None:
        return _load_forecaster(spark, folder.path, card)
    if {"metadata", "stages"} <= set(folder.names()):
        return LoadedModel(folder.path, PipelineModel.load(folder.path))
    registry_path, _, stage = folder.path.rpartition("/")
    if not registry_path or stage not in STAGES:
        raise ConfigurationError(
            f"{model_uri!r} is neither a saved model nor <registry>/<stage>."
        )
    return ModelRegistry(spark, registry_path).load(stage)


def _load_forecaster(spark: SparkSession, path: str, card: dict) -> LoadedModel:
    if "input_size" not in card:
        # Backward compatibility: earlier releases saved the encoder and trees as a single Spark ML pipeline.
        return LoadedModel(path, PipelineModel.load(f"{path}/pipeline"))
    encoding = Encoding(
        card["fills"],
        spark.read.schema(CATEGORY_SCHEMA).parquet(f"{path}/categories"),
        card["input_size"],
    )
    return LoadedModel(
        path, Forecaster(encoding, GBTRegressionModel.load(f"{path}/trees"))
    )
