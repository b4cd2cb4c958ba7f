"""Streaming ingestion of raw data: landing line routing, silver upserts and feed quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.jsontext import STRICT_JSON_OPTIONS, is_blank, is_json_object
from fuelcast.functions.times import MICROS_PER_HOUR, utc_date
from fuelcast.operators import cleaning
from fuelcast.schemas import (
    BRONZE_SCHEMA,
    COUNT,
    DAY,
    INSTANT,
    LANDING_LINES_SCHEMA,
    REPORT_COLUMNS,
    SILVER_SCHEMA,
    TEXT,
    schema_of,
)
from fuelcast.sources.tables import replace_table
from fuelcast.sources.updates import PartitionedTable, Rewrite
from fuelcast.streaming.runner import StreamJob
from fuelcast.workspace import cached

ACCEPTED_SCHEMA = StructType(
    [LANDING_LINES_SCHEMA["line_id"], *(SILVER_SCHEMA[name] for name in REPORT_COLUMNS)]
).add("batch_id", COUNT)
DEAD_LETTERS_SCHEMA = (
    StructType(list(LANDING_LINES_SCHEMA)).add("route", TEXT).add("batch_id", COUNT)
)
FEED_WINDOWS_SCHEMA = schema_of(
    source_api=TEXT,
    window_start=INSTANT,
    total_rows=COUNT,
    null_price_rows=COUNT,
    incomplete_rows=COUNT,
    forbidden_price_rows=COUNT,
    period=DAY,
)


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse landing lines, adding normalized report columns and a ``route``: blank, broken, incomplete or accepted."""
    parsed_lines = lines.select(
        "*", F.from_json("raw_line", BRONZE_SCHEMA, STRICT_JSON_OPTIONS).alias("record")
    )
    reports = parsed_lines.select(*lines.columns, "record.*").withColumn(
        "effective_date", F.col("folder_date")
    )
    route = (
        F.when(is_blank("raw_line"), "blank")
        .when(~is_json_object("raw_line"), "broken")
        .when(cleaning.is_incomplete(), "incomplete")
        .otherwise("accepted")
    )
    return cleaning.normalize(reports, keep=lines.columns).withColumn("route", route)


class LineIngestor:
    """Appends valid landing lines to ``accepted`` as reports, and rejected lines to ``dead_letters`` unchanged."""

    def __init__(self, spark: SparkSession, job: StreamJob) -> None:
        self.job = job
        self.accepted = PartitionedTable(
            spark, job.path("accepted"), ACCEPTED_SCHEMA, "batch_id"
        )
        self.dead_letters = PartitionedTable(
            spark, job.path("dead_letters"), DEAD_LETTERS_SCHEMA, "batch_id"
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream of landing lines."""
        return self.job.start(route_lines(lines), self._append)

    def result(self) -> DataFrame:
        """Return one row per line from both tables, with the main report columns for accepted lines."""
        report_columns = [
            "event_id",
            "country_code",
            "station_id",
            "fuel_type",
            "price",
            "collected_at_ts",
        ]
        accepted = self.accepted.read().selectExpr(
            "line_id", "'accepted' AS route", "effective_date", *report_columns
        )
        rejected = self.dead_letters.read().selectExpr(
            "line_id", "route", "folder_date AS effective_date"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _append(self, routed_lines: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("route") == "accepted"
        with cached(routed_lines):
            # Each batch overwrites its own partition, so retries do not create duplicates.
            for table, condition in (
                (self.accepted, is_accepted),
                (self.dead_letters, ~is_accepted),
            ):
                columns = [name for name in table.schema.names if name != "batch_id"]
                replace_table(
                    routed_lines.filter(condition).select(*columns),
                    f"{table.path}/batch_id={batch_id}",
                )


class StreamingSilver:
    """Incrementally updates ``silver`` to match a batch curation of all raw reports received so far.

    The state store holds the latest version of each event, even if its price is invalid, so an older version
    cannot restore a deleted event. It also tracks every effective date seen for the event, which identifies
    the partitions to rewrite without a table scan.
    """

    def __init__(self, spark: SparkSession, job: StreamJob, rules: DataFrame) -> None:
        self.job = job
        self.rules = rules
        self.silver = PartitionedTable(
            spark, job.path("silver"), SILVER_SCHEMA, "effective_date"
        )

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start the query on a stream of bronze rows."""
        # The minimum of this struct is the version that ``cleaning.latest_version_order`` ranks first.
        nulls_last = ", ".join(
            f"{name} IS NULL, {name}" for name in cleaning.TIE_BREAKERS
        )
        version_sort_key = (
            f"struct(-unix_micros(collected_at_ts), {nulls_last}, collected_at_ts)"
        )
        latest_versions = (
            cleaning.drop_incomplete(cleaning.normalize(reports))
            .groupBy("event_id")
            .agg(
                *to_aliased_columns(
                    winner=f"min({version_sort_key})",
                    dates="collect_set(effective_date)",
                )
            )
            .select("event_id", "winner.*", "dates")
            .select(*REPORT_COLUMNS, "dates")
        )
        return self.job.maintain(latest_versions, self._plan, "update")

    def result(self) -> DataFrame:
        """Return the stored silver table."""
        return self.silver.read()

    def _plan(self, latest_versions: DataFrame) -> list[Rewrite]:
        valid_reports = cleaning.project_to_silver(
            cleaning.filter_valid_prices(latest_versions, self.rules)
        )
        replaced_keys = latest_versions.selectExpr(
            "event_id", "explode(dates) AS effective_date"
        )
        return [self.silver.upsert(valid_reports, ["event_id"], replaced_keys)]


class FeedMonitor:
    """Counts rows and errors per feed in sliding ``windows`` over collection time."""

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        rules: DataFrame,
        slide_hours: int = 6,
        slides_per_window: int = 4,
    ) -> None:
        self.job = job
        self.rules = rules
        self.slide_micros = slide_hours * MICROS_PER_HOUR
        self.slides = slides_per_window
        self.windows = PartitionedTable(
            spark, job.path("windows"), FEED_WINDOWS_SCHEMA, "period"
        )

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start the query on a stream of bronze rows."""
        # Spark's window() drops rows with a null timestamp; here they are counted once, under a null window.
        slide = f"{self.slide_micros}L"
        latest_window_start = f"unix_micros(collected_at_ts) - pmod(unix_micros(collected_at_ts), {slide})"
        window_starts = F.expr(
            f"sequence(newest - {self.slides - 1} * {slide}, newest, {slide})"
        )
        window_counts = (
            cleaning.with_price_problem(cleaning.normalize(reports), self.rules)
            .select(
                "source_api",
                "price",
                "price_problem",
                *to_aliased_columns(
                    incomplete=cleaning.is_incomplete(), newest=latest_window_start
                ),
            )
            .withColumn("start", F.explode_outer(window_starts))
            .groupBy(
                "source_api",
                *to_aliased_columns(window_start="timestamp_micros(start)"),
            )
            .agg(
                *to_aliased_columns(
                    total_rows="count(*)",
                    null_price_rows="count_if(price IS NULL)",
                    incomplete_rows="count_if(incomplete)",
                    forbidden_price_rows="count_if(NOT incomplete AND price_problem IS NOT NULL)",
                )
            )
        )
        return self.job.maintain(window_counts, self._plan, "update")

    def result(self) -> DataFrame:
        """Return the stored counts per feed and window."""
        return self.windows.read().drop("period")

    def _plan(self, window_counts: DataFrame) -> list[Rewrite]:
        period = self.job.period(
            utc_date("coalesce(window_start, timestamp_micros(0))")
        )
        return [
            self.windows.upsert(
                window_counts.withColumn("period", period),
                ["source_api", "window_start"],
            )
        ]
