"""Data quality queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators.cleaning import curate
from fuelcast.quality import consensus, deliveries, feeds, profiles, stations
from fuelcast.sources.datasets import load, load_all
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import make_unique_path


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the landed JSON and the bronze schema by day, field and problem type."""
    return profiles.detect_schema_drift(load(spark, data_dir, "landing_lines"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column and check the schema's not-null constraints."""
    return profiles.profile_columns(load(spark, data_dir, "price_reports"))


def layer_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality counts and the quality gate result for the bronze, curated and stored silver data."""
    bronze, rules, silver = load_all(
        spark, data_dir, "price_reports", "price_rules", "observations"
    )
    return profiles.summarize_layers(
        {"bronze": bronze, "curated": curate(bronze, rules), "stored": silver}
    )


def dominant_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stations, brands and event ids in the raw reports."""
    return profiles.find_heavy_hitters(load(spark, data_dir, "price_reports"))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows rejected by curation, with reasons, to a quarantine table and return it."""
    rejects = deliveries.find_rejected_reports(
        *load_all(spark, data_dir, "price_reports", "price_rules")
    )
    return overwrite_and_reload(rejects, make_unique_path(spark, "quarantine"))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by curation outcome for each feed and day."""
    return deliveries.compute_curation_funnel(
        *load_all(spark, data_dir, "price_reports", "price_rules")
    )


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each corrected event, with the changes between versions."""
    return deliveries.build_revision_history(load(spark, data_dir, "price_reports"))


def replay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that are added, missing or changed in the replayed batch."""
    tables = load_all(
        spark, data_dir, "price_reports", "replayed_reports", "price_rules"
    )
    return deliveries.reconcile_replay(*tables)


def price_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the allowed price ranges against the reported prices."""
    return deliveries.evaluate_price_rules(
        *load_all(spark, data_dir, "price_reports", "price_rules")
    )


def daily_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages and low volume for each feed and day."""
    return feeds.check_feed_volume(load(spark, data_dir, "observations"))


def source_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's weekly arrival delays and the number of reports that missed the next morning's run."""
    return feeds.compute_feed_lateness(load(spark, data_dir, "observations"))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prices restated by late-arriving reports."""
    return feeds.find_restatements(load(spark, data_dir, "observations"))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price differences between feeds that cover the same pumps."""
    return feeds.compare_feeds(load(spark, data_dir, "observations"))


def consensus_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one price per pump and day, weighting each feed by its agreement with the others."""
    return consensus.compute_consensus_prices(load(spark, data_dir, "observations"))


def echoed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate reports resent under a new id and pair each with its original."""
    return feeds.find_near_duplicates(load(spark, data_dir, "observations"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reported days and the longest reporting gap for each registered pump."""
    return stations.compute_coverage(
        *load_all(spark, data_dir, "station_profiles", "observations")
    )


def station_profile_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that do not match the station profiles."""
    return stations.find_register_mismatches(
        *load_all(spark, data_dir, "observations", "station_profiles")
    )


def match_unlisted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match observations with a missing or unknown station id to the nearest candidate station."""
    return stations.match_nearest_station(
        *load_all(spark, data_dir, "observations", "station_profiles")
    )


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices unchanged for at least two weeks, which suggests a stale feed."""
    return stations.find_stale_price_runs(load(spark, data_dir, "observations"))


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are within the national bounds but are outliers for their region and day."""
    return stations.detect_regional_outliers(load(spark, data_dir, "observations"))


def station_brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's brand validity periods to a history table and return it."""
    history = stations.build_brand_history(load(spark, data_dir, "observations"))
    return overwrite_and_reload(history, make_unique_path(spark, "brand-history"))
