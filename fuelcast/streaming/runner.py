"""Write streams to tables with exactly-once semantics for each micro-batch.

No job sets a watermark, because corrections must be applied however late they arrive. State is therefore kept on
disk: in RocksDB for Spark's streaming aggregations, and otherwise in incremental state tables and partitioned tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelcast.errors import ConfigurationError
from fuelcast.sources.files import Folder
from fuelcast.sources.tables import replace_table
from fuelcast.sources.updates import Rewrite, commit_once

# Maps a micro-batch to the table rewrites it requires.
RewritePlanner = Callable[[DataFrame], Sequence[Rewrite]]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """The table location, checkpoint location and trigger of a streaming job.

    Without a trigger ``interval`` such as "5 minutes", the job processes all available data and stops. Time-based
    tables are partitioned into periods of ``period_days``, which cannot change after the first run, and a
    micro-batch rewrites only the affected periods.
    """

    folder: str
    interval: str | None = None
    period_days: int = 7

    def path(self, table: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.folder}/{table}"

    def period(self, date_col: Column) -> Column:
        """Return the start date of the period containing ``date_col``."""
        return F.date_sub(
            date_col, F.pmod(F.unix_date(date_col), F.lit(self.period_days))
        )

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``batch_handler``, which must be idempotent."""
        self._fix_layout(stream.sparkSession)
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        conf = stream.sparkSession.conf
        has_user_provider = conf.get(_STATE_STORE_SETTING, None) is not None
        if not has_user_provider:
            conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start(checkpointLocation=self.path("progress"))
        finally:
            if not has_user_provider:
                conf.unset(_STATE_STORE_SETTING)

    def maintain(
        self, stream: DataFrame, planner: RewritePlanner, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that commits the rewrites from ``planner`` together, exactly once per micro-batch."""
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            journal = Folder(spark, self.path(f"journal/{batch_id}"))
            if output_mode == "update":
                # Each read of an aggregated batch updates the state store, so read it exactly once, even on
                # a retry. Reloading it in the job's own session also re-enables adaptive query execution.
                staging_path = journal.new_scratch()
                replace_table(batch, staging_path)
                batch = spark.read.schema(batch.schema).parquet(staging_path)
            commit_once(spark, journal.path, lambda: planner(batch))
            journal.discard_scratch()

        return self.start(stream, process_batch, output_mode)

    def _fix_layout(self, spark: SparkSession) -> None:
        folder = Folder(spark, self.folder)
        layout = {"period_days": self.period_days}
        stored_layout = folder.read_record("layout.json")
        if stored_layout is None:
            folder.write_record("layout.json", layout)
        elif stored_layout != layout:
            raise ConfigurationError(
                f"The tables in {self.folder} are laid out as {stored_layout}, not {layout}."
            )
