"""Station-level streaming jobs: current prices, price jump alerts and reporting sessions.

To limit data skew, each job pre-aggregates a micro-batch by station and day, or ranks it in slices, so that
the rows of a high-volume station never all end up in one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelcast.functions.columns import to_aliased_columns
from fuelcast.functions.times import MICROS_PER_HOUR, utc_date
from fuelcast.operators.joins import null_safe_join, lookup_join
from fuelcast.operators.ordering import OrderedGroups, lag
from fuelcast.schemas import (
    COUNT,
    DAY,
    FLAG,
    INSTANT,
    NUMBER,
    PUMP,
    PUMP_DAY_KEYS,
    TEXT,
    schema_of,
)
from fuelcast.sources.updates import PartitionedTable, Rewrite
from fuelcast.streaming.ledger import IncrementalStateTable
from fuelcast.streaming.runner import StreamJob
from fuelcast.workspace import materialize

# Alert on changes above 5%. The epsilon stops floating-point error from flagging a change of exactly 5%.
JUMP_RATIO_THRESHOLD = 0.050000001

_PUMP_PERIOD_KEY = (*PUMP, "period")
_PUMP_TYPES = dict.fromkeys(PUMP, TEXT)
# Field order matters: these structs must sort in report order, by collection time and then event ID.
_QUOTE_STRUCT = schema_of(collected_at_ts=INSTANT, event_id=TEXT, price=NUMBER)
_CLOSING_REPORT_STRUCT = schema_of(
    collected_at_ts=INSTANT, event_id=TEXT, price=NUMBER, brand=TEXT
)

PRICE_BOARD_SCHEMA = schema_of(
    **_PUMP_TYPES,
    event_id=TEXT,
    brand=TEXT,
    price=NUMBER,
    effective_date=DAY,
    collected_at_ts=INSTANT,
    previous_date=DAY,
    previous_price=NUMBER,
    reports=COUNT,
    previous_close=_CLOSING_REPORT_STRUCT,
)
QUOTES_SCHEMA = schema_of(
    **_PUMP_TYPES, collected_at_ts=INSTANT, event_id=TEXT, price=NUMBER, period=DAY
)
PERIOD_ENDS_SCHEMA = schema_of(
    **_PUMP_TYPES, opening=_QUOTE_STRUCT, closing=_QUOTE_STRUCT, period=DAY
)
ALERTS_SCHEMA = schema_of(
    event_id=TEXT,
    **_PUMP_TYPES,
    collected_at_ts=INSTANT,
    price=NUMBER,
    previous_event_id=TEXT,
    previous_price=NUMBER,
    change_ratio=NUMBER,
    opens_period=FLAG,
    period=DAY,
)
SESSIONS_SCHEMA = schema_of(
    station_id=TEXT,
    spell_start=INSTANT,
    spell_end=INSTANT,
    reports=COUNT,
    silence_hours=NUMBER,
)


class StreamingPriceBoard:
    """Maintains a ``board`` with each pump's current price and the closing price of its previous reported day.

    Each row holds the closing reports of the pump's two latest days, which is all that a late report can affect.
    Partial boards can therefore be merged, and a micro-batch only appends its own.
    """

    def __init__(self, spark: SparkSession, job: StreamJob) -> None:
        self.job = job
        self.board = IncrementalStateTable(
            spark, job.path("board"), PRICE_BOARD_SCHEMA, PUMP, self._combine
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start the query on a stream of silver rows."""
        previous_day_defaults = {
            "previous_date": F.lit(None),
            "previous_price": F.lit(None),
            "previous_close": F.lit(None),
        }
        board_rows = (
            observations.filter("station_id IS NOT NULL")
            .withColumns({**previous_day_defaults, "reports": F.lit(1)})
            .to(PRICE_BOARD_SCHEMA)
        )
        return self.job.maintain(board_rows, lambda batch: [self.board.add(batch)])

    def result(self) -> DataFrame:
        """Return the stored price board."""
        return self.board.read().drop("previous_close")

    @staticmethod
    def _combine(partial_boards: DataFrame) -> DataFrame:
        daily_closes = partial_boards.selectExpr(
            *PUMP,
            f"""stack(2, effective_date, struct({', '.join(_CLOSING_REPORT_STRUCT.names)}), reports, previous_date, previous_close, 0L)
                AS (effective_date, close, reports)""",
        )
        latest_first = Window.partitionBy(*PUMP).orderBy(F.desc("effective_date"))
        return (
            daily_closes.filter("effective_date IS NOT NULL")
            .groupBy(*PUMP_DAY_KEYS)
            .agg(*to_aliased_columns(close="max(close)", day_reports="sum(reports)"))
            .select(
                "*",
                *to_aliased_columns(
                    place=F.row_number().over(latest_first),
                    previous_date=F.lead("effective_date").over(latest_first),
                    previous_close=F.lead("close").over(latest_first),
                    reports=F.sum("day_reports").over(Window.partitionBy(*PUMP)),
                ),
            )
            .filter("place = 1")
            .selectExpr("*", "close.*", "previous_close.price AS previous_price")
        )


class StreamingJumpAlerts:
    """Maintains ``alerts`` for prices that differ from the pump's previous report by more than ``jump_ratio``.

    A late report can fall between any two others, so all ``quotes`` are retained, partitioned by period. A
    micro-batch looks up only its own pumps and periods. The first report of a period is compared using
    ``period_ends``, which stores each pump's first and last quote per period, however old the previous quote is.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        jump_ratio: float = JUMP_RATIO_THRESHOLD,
    ) -> None:
        self.job = job
        self.jump_ratio = jump_ratio
        self.quotes = PartitionedTable(
            spark, job.path("quotes"), QUOTES_SCHEMA, "period", PUMP
        )
        self.period_ends = IncrementalStateTable(
            spark, job.path("period_ends"), PERIOD_ENDS_SCHEMA, PUMP, self._outermost
        )
        self.alerts = PartitionedTable(
            spark, job.path("alerts"), ALERTS_SCHEMA, "period"
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start the query on a stream of silver rows."""
        quotes = observations.filter("station_id IS NOT NULL")
        quotes = quotes.withColumn(
            "period", self.job.period(utc_date("collected_at_ts"))
        )
        return self.job.maintain(quotes.select(*QUOTES_SCHEMA.names), self._plan)

    def result(self) -> DataFrame:
        """Return the alerts that late data has not retracted."""
        return self.alerts.read().drop("opens_period", "period")

    def _plan(self, batch: DataFrame) -> list[Rewrite]:
        quote_expr = f"struct({', '.join(_QUOTE_STRUCT.names)})"
        affected_keys = materialize(batch.select(*_PUMP_PERIOD_KEY).distinct())
        stored_quotes = self.quotes.find(
            affected_keys, self.quotes.partitions_of(affected_keys)
        )
        quotes = lookup_join(
            stored_quotes, affected_keys, _PUMP_PERIOD_KEY, "left_semi"
        ).unionByName(batch)
        period_bounds = materialize(
            self._outermost(
                quotes.select(
                    *_PUMP_PERIOD_KEY,
                    *to_aliased_columns(opening=quote_expr, closing=quote_expr),
                )
            )
        )
        intra_period_pairs = (
            OrderedGroups.of(quotes, _PUMP_PERIOD_KEY, ["collected_at_ts", "event_id"])
            .add(before=lag(quote_expr))
            .rows()
            .selectExpr(
                *_PUMP_PERIOD_KEY,
                f"{quote_expr} AS quote",
                "before",
                "false AS opens_period",
            )
        )
        opening_pairs = materialize(self._affected_openings(period_bounds))
        alerts = (
            intra_period_pairs.unionByName(opening_pairs)
            .selectExpr(
                "*",
                "quote.*",
                "before.event_id AS previous_event_id",
                "before.price AS previous_price",
                "quote.price / before.price - 1 AS change_ratio",
            )
            .filter(F.abs("change_ratio") > self.jump_ratio)
        )
        recomputed_keys = period_bounds.selectExpr(
            *_PUMP_PERIOD_KEY, "false AS opens_period"
        ).union(opening_pairs.select(*_PUMP_PERIOD_KEY, "opens_period"))
        return [
            self.quotes.append(batch),
            self.period_ends.add(period_bounds),
            self.alerts.upsert(
                alerts, [*PUMP, "opens_period"], replaced=recomputed_keys
            ),
        ]

    @staticmethod
    def _outermost(period_bounds: DataFrame) -> DataFrame:
        return period_bounds.groupBy(*_PUMP_PERIOD_KEY).agg(
            *to_aliased_columns(opening="min(opening)", closing="max(closing)")
        )

    def _affected_openings(self, updated_bounds: DataFrame) -> DataFrame:
        """Return the first quote of each updated period and of the pump's next period, each with its previous quote."""
        stored_bounds = null_safe_join(
            self.period_ends.find(updated_bounds), updated_bounds, PUMP, "left_semi"
        )
        unchanged_bounds = null_safe_join(
            stored_bounds, updated_bounds, _PUMP_PERIOD_KEY, "left_anti"
        ).selectExpr("*", "false AS touched")
        pump_window = Window.partitionBy(*PUMP).orderBy("period")
        return (
            unchanged_bounds.unionByName(
                updated_bounds.selectExpr("*", "true AS touched")
            )
            .withColumns(
                {
                    "before": F.lag("closing").over(pump_window),
                    "follows_touched": F.lag("touched").over(pump_window),
                }
            )
            .filter("touched OR follows_touched")
            .selectExpr(
                *PUMP, "period", "opening AS quote", "before", "true AS opens_period"
            )
        )


class ReportSessionizer:
    """Groups each station's reports into sessions (``spells``) with gaps of at most ``max_gap_hours``.

    The sessions are the only state needed: a late report extends one, merges two or starts a new one. A micro-batch
    therefore appends only its own sessions, and those within the maximum gap are merged when the state is combined.
    """

    def __init__(
        self, spark: SparkSession, job: StreamJob, max_gap_hours: int = 48
    ) -> None:
        self.job = job
        self.max_gap_micros = max_gap_hours * MICROS_PER_HOUR
        self.spells = IncrementalStateTable(
            spark, job.path("spells"), SESSIONS_SCHEMA, ["station_id"], self._unite
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start the query on a stream of silver rows."""
        session_columns = to_aliased_columns(
            spell_start="collected_at_ts",
            spell_end="collected_at_ts",
            reports="1",
            silence_hours="NULL",
        )
        single_report_sessions = (
            observations.filter("station_id IS NOT NULL")
            .select("station_id", *session_columns)
            .to(SESSIONS_SCHEMA)
        )
        return self.job.maintain(
            single_report_sessions, lambda batch: [self.spells.add(batch)]
        )

    def result(self) -> DataFrame:
        """Return the stored sessions."""
        return self.spells.read()

    def _unite(self, partial_sessions: DataFrame) -> DataFrame:
        session_aggs = to_aliased_columns(
            spell_start="min(spell_start)",
            spell_end="max(spell_end)",
            reports="sum(reports)",
        )
        station_window = Window.partitionBy("station_id").orderBy("spell_start")
        previous_end = F.max("spell_end").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("spell_start") - F.unix_micros(previous_end)
        # Buckets are as wide as the maximum gap, so partial sessions that start in the same bucket always merge.
        time_bucket = f"floor(unix_micros(spell_start) / {self.max_gap_micros})"
        return (
            partial_sessions.groupBy(
                "station_id", *to_aliased_columns(slot=time_bucket)
            )
            .agg(*session_aggs)
            .withColumn("after_outage", gap_micros > self.max_gap_micros)
            .withColumn("spell", F.count_if("after_outage").over(station_window))
            .groupBy("station_id", "spell")
            .agg(*session_aggs)
            .withColumn("silence_hours", gap_micros / MICROS_PER_HOUR)
        )
