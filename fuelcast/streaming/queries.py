"""Entry points that run each streaming job until it has processed all available data in a directory."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting.inputs import train_and_register_from_dir
from fuelcast.forecasting.model import QUICK_SETTINGS, ForecasterSettings
from fuelcast.sources.datasets import load, load_stream
from fuelcast.streaming.ingest import FeedMonitor, LineIngestor, StreamingSilver
from fuelcast.streaming.runner import StreamJob
from fuelcast.streaming.series import (
    StreamingDailyPrices,
    StreamingForecastErrors,
    StreamingForecasts,
)
from fuelcast.streaming.stations import (
    StreamingJumpAlerts,
    StreamingPriceBoard,
    ReportSessionizer,
)
from fuelcast.workspace import make_unique_path


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landing lines to the accepted or dead-letter table and return each line's route."""
    ingestor = LineIngestor(spark, _create_stream_job(spark))
    ingestor.start(load_stream(spark, data_dir, "landing_lines")).awaitTermination()
    return ingestor.result()


def stream_curate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the stream of raw reports into a silver table and return it."""
    silver = StreamingSilver(
        spark, _create_stream_job(spark), load(spark, data_dir, "price_rules")
    )
    silver.start(load_stream(spark, data_dir, "price_reports")).awaitTermination()
    return silver.result()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and errors per feed over 24-hour windows that slide every six hours."""
    monitor = FeedMonitor(
        spark, _create_stream_job(spark), load(spark, data_dir, "price_rules")
    )
    monitor.start(load_stream(spark, data_dir, "price_reports")).awaitTermination()
    return monitor.result()


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute and return the daily mean price, standard deviation and station count per series."""
    prices = StreamingDailyPrices(spark, _create_stream_job(spark))
    prices.start(load_stream(spark, data_dir, "observations")).awaitTermination()
    return prices.result()


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest price per pump and return it."""
    board = StreamingPriceBoard(spark, _create_stream_job(spark))
    board.start(load_stream(spark, data_dir, "observations")).awaitTermination()
    return board.result()


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes of more than 5% and return the alerts that late data has not retracted."""
    alerts = StreamingJumpAlerts(spark, _create_stream_job(spark))
    alerts.start(load_stream(spark, data_dir, "observations")).awaitTermination()
    return alerts.result()


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's reports and return the sessions with the gaps between them."""
    sessionizer = ReportSessionizer(spark, _create_stream_job(spark))
    sessionizer.start(load_stream(spark, data_dir, "observations")).awaitTermination()
    return sessionizer.result()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the forecast and observation streams and return each forecast's error."""
    errors = StreamingForecastErrors(spark, _create_stream_job(spark))
    forecasts = load_stream(spark, data_dir, "forecast_log")
    errors.start(
        forecasts, load_stream(spark, data_dir, "observations")
    ).awaitTermination()
    return errors.result()


def stream_next_day_forecasts(
    spark: SparkSession, data_dir: str, settings: ForecasterSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train and register a model, score the observation stream and return the latest forecast per series."""
    forecasts = StreamingForecasts(
        spark,
        _create_stream_job(spark),
        train_and_register_from_dir(spark, data_dir, settings).saved.uri,
    )
    forecasts.start(load_stream(spark, data_dir, "observations")).awaitTermination()
    return forecasts.result()


def _create_stream_job(spark: SparkSession) -> StreamJob:
    return StreamJob(make_unique_path(spark, "stream"))
