"""The command line: one subcommand per job. Each prints its outcome as one line of JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from fuelcast.catalog import QUERIES
from fuelcast.errors import ConfigurationError, FuelcastError
from fuelcast.forecasting.model import ForecasterSettings
from fuelcast.forecasting.registry import PRODUCTION, STAGES, STAGING, ModelRegistry
from fuelcast.forecasting.replay import run_champion_challenger
from fuelcast.forecasting.training import train_unregistered
from fuelcast.plans import incremental, jobs
from fuelcast.plans.daily import Lakehouse, run_daily
from fuelcast.plans.trial import run_trial
from fuelcast.schemas import GOLD_SCHEMA
from fuelcast.session import build_session
from fuelcast.sources.bronze import read_bronze
from fuelcast.sources.tables import create_table, read_table

log = logging.getLogger(__name__)

Options = argparse.Namespace


def curate(spark: SparkSession, options: Options) -> dict:
    """Clean raw reports and replace the silver table."""
    summary = jobs.build_silver(
        spark,
        options.bronze,
        options.silver,
        options.input_format,
        options.output_format,
        _load_rules(spark, options),
        options.minimum_rows,
        options.partition_by,
    )
    return asdict(summary)


def features(spark: SparkSession, options: Options) -> dict:
    """Build daily features from silver and replace the gold table."""
    formats = (options.input_format, options.output_format)
    return {
        "gold_rows": jobs.build_gold(
            spark, options.silver, options.gold, *formats, options.partition_by
        )
    }


def train(spark: SparkSession, options: Options) -> dict:
    """Fit the forecaster on gold and save it as a new version, or unregistered in a folder of its own."""
    if options.unregistered:
        gold = read_table(spark, options.gold, options.input_format, GOLD_SCHEMA)
        return asdict(
            train_unregistered(gold, options.models, _settings(options)).saved
        )
    run = jobs.train_model(
        spark,
        options.gold,
        options.models,
        options.input_format,
        _settings(options),
        options.stage,
    )
    return asdict(run.saved)


def score(spark: SparkSession, options: Options) -> dict:
    """Forecast the day after gold's latest date and replace the predictions table."""
    formats = (options.input_format, options.output_format)
    return {
        "forecasts": jobs.score_latest(
            spark, options.gold, options.predictions, options.model, *formats
        )
    }


def daily(spark: SparkSession, options: Options) -> dict:
    """Run curate, features, train and score on the folders under one root, or on a path for each layer."""
    lake = _build_lakehouse(options)
    rules = _load_rules(spark, options)
    settings = _settings(options)
    return run_daily(
        spark,
        lake,
        options.run_id,
        rules,
        settings,
        options.output_format,
        options.partition_by,
    )


def trial(spark: SparkSession, options: Options) -> dict:
    """After a daily run, fit an unregistered model and store its forecasts beside those of the staged one."""
    compared = run_trial(
        spark,
        _build_lakehouse(options),
        options.model,
        _settings(options),
        options.input_format,
    )
    create_table(compared, options.output)
    return {"forecasts": read_table(spark, options.output).count()}


def merge(spark: SparkSession, options: Options) -> dict:
    """Apply one raw delivery to silver and gold tables that were written with --by-date."""
    delivery = read_bronze(spark, options.bronze, options.input_format)
    counts = incremental.merge_delivery(
        delivery, options.silver, options.journal, _load_rules(spark, options)
    )
    incremental.refresh_gold(spark, options.silver, options.gold, options.journal)
    return asdict(counts)


def promote(spark: SparkSession, options: Options) -> dict:
    """Move a model version to a stage."""
    registry = ModelRegistry(spark, options.models)
    registry.set_stage(options.version, options.stage)
    return registry.stages()


def challenge(spark: SparkSession, options: Options) -> dict:
    """Train a new version and promote it only if it beats the one in production."""
    gold = read_table(spark, options.gold, options.input_format, GOLD_SCHEMA)
    return run_champion_challenger(
        gold, ModelRegistry(spark, options.models), _settings(options), options.min_gain
    )


def report(spark: SparkSession, options: Options) -> dict:
    """Run a ready-made query on a data folder and store its result as a new table."""
    result = QUERIES[options.query](spark, options.data)
    create_table(result, options.output, options.output_format)
    return {
        "rows": read_table(
            spark, options.output, options.output_format, result.schema
        ).count()
    }


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. The chosen one is left in ``run``."""
    parser = argparse.ArgumentParser(prog="fuelcast", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    parsers: dict[Callable, argparse.ArgumentParser] = {}
    for job, paths in {
        curate: ("bronze", "silver"),
        features: ("silver", "gold"),
        train: ("gold", "models"),
        score: ("gold", "model", "predictions"),
        daily: (),
        trial: ("model", "output"),
        merge: ("bronze", "silver", "gold", "journal"),
        promote: ("models",),
        challenge: ("gold", "models"),
        report: ("data", "output"),
    }.items():
        parsers[job] = subcommands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        parsers[job].set_defaults(run=job)
        for path in paths:
            parsers[job].add_argument(f"--{path}", required=True, metavar="PATH")

    def option(flag: str, *used_by: Callable, **details) -> None:
        for job in used_by:
            parsers[job].add_argument(flag, **details)

    option(
        "query",
        report,
        choices=QUERIES,
        metavar="QUERY",
        help=f"one of: {', '.join(QUERIES)}",
    )
    option("--input-format", curate, merge, default="json")
    option(
        "--input-format", features, train, score, challenge, trial, default="parquet"
    )
    option("--output-format", curate, features, score, daily, report, default="parquet")
    by_date = {
        "dest": "partition_by",
        "action": "store_const",
        "const": ["effective_date"],
        "default": [],
    }
    option(
        "--by-date",
        curate,
        features,
        daily,
        help="write one folder per date, as merge needs",
        **by_date,
    )
    option(
        "--rules",
        curate,
        daily,
        merge,
        metavar="PATH",
        help="Parquet table of price rules; default: built in",
    )
    option("--minimum-rows", curate, type=int, default=1)
    option("--run-id", daily, help="give the id of a stopped run to resume it")
    option("--stage", train, choices=STAGES, default=STAGING)
    option(
        "--no-stage",
        train,
        dest="stage",
        action="store_const",
        const=None,
        help="give the version no stage",
    )
    option(
        "--unregistered",
        train,
        action="store_true",
        help="take --models as the model's own folder",
    )
    option("--stage", promote, choices=STAGES, default=PRODUCTION)
    option("--version", promote, type=int, required=True)
    option(
        "--min-gain",
        challenge,
        type=float,
        default=0.0,
        help="share by which the error must fall",
    )
    option(
        "--root",
        daily,
        trial,
        metavar="PATH",
        help="holds one folder for each layer that is not given its own",
    )
    for layer in fields(Lakehouse):
        option(f"--{layer.name}", daily, trial, metavar="PATH")
    for field in fields(ForecasterSettings):
        kind = (
            {"action": argparse.BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        option(
            f"--{field.name.replace('_', '-')}",
            train,
            daily,
            trial,
            challenge,
            default=field.default,
            **kind,
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if it refused its input."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fuelcast").setLevel(logging.INFO)
    with build_session(f"fuelcast-{options.run.__name__}") as spark:
        try:
            print(json.dumps(options.run(spark, options)))
        except FuelcastError as refusal:
            log.error("%s", refusal)
            return 1
    return 0


def _build_lakehouse(options: Options) -> Lakehouse:
    usual = {} if options.root is None else asdict(Lakehouse.under(options.root))
    paths = {
        layer.name: getattr(options, layer.name) or usual.get(layer.name)
        for layer in fields(Lakehouse)
    }
    if missing := [f"--{layer}" for layer, path in paths.items() if path is None]:
        raise ConfigurationError(f"Give --root, or else {', '.join(missing)}.")
    return Lakehouse(**paths)


def _load_rules(spark: SparkSession, options: Options) -> DataFrame | None:
    return None if options.rules is None else read_table(spark, options.rules)


def _settings(options: Options) -> ForecasterSettings:
    return ForecasterSettings(
        **{
            field.name: getattr(options, field.name)
            for field in fields(ForecasterSettings)
        }
    )
