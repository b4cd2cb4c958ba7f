"""Idempotent, resumable updates to partitioned Parquet tables.

An update stages the affected partitions once, in a journal directory on the table's file system, and publishes
them by renaming directories. An interrupted run is completed by the next one, and a committed update is never
applied twice. Nothing is deleted: superseded partitions are archived in the journal, under ``replaced``.
A table supports one writer at a time, and an interrupted update must be completed before the next one starts.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast.errors import ConfigurationError
from fuelcast.functions.literals import create_literal_df
from fuelcast.operators.joins import bloom_prefilter, anti_join
from fuelcast.schemas import COUNT
from fuelcast.sources.files import Folder

# Random event ids account for most of a table's size, and Snappy cannot compress them.
COMPRESSION = "zstd"

_KEY_HASH = "key_hash"
# Maximum number of keys for point lookups via Parquet's page index. Each lookup reads a page of _PAGE_ROWS rows.
_MAX_LOOKUP_KEYS = 256
_PAGE_ROWS = 128

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Parquet's default row group size, which is buffered for each open file.
_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``partition``, a date or numeric column.

    With ``lookup_keys``, updates sort each file by a hash of those columns to enable data skipping in ``find``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    lookup_keys: Sequence[str] = ()

    def create(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the table with ``df``. If ``gather`` is False, each task writes its own files with no shuffle."""
        df = self.as_stored(df)
        writer = (df.hint("rebalance", self.partition) if gather else df).write
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", self.partition, COMPRESSION
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``: at most one per calendar day or bucket."""
        return {
            str(value) for (value,) in df.select(self.partition).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table that does not exist yet reads as empty."""
        return self._scan(partitions).select(*self.schema.names)

    def find(
        self, keys_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return all rows whose lookup keys are in ``keys_df``, plus all rows of any false-positive keys."""
        hashes = (
            keys_df.select(F.xxhash64(*self.lookup_keys))
            .distinct()
            .take(_MAX_LOOKUP_KEYS + 1)
        )
        if len(hashes) > _MAX_LOOKUP_KEYS:
            return bloom_prefilter(self.read(partitions), keys_df, self.lookup_keys)
        predicate = " OR ".join(
            ["false", *(f"{_KEY_HASH} = {value}L" for (value,) in hashes)]
        )
        return self._scan(partitions).filter(predicate).select(*self.schema.names)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, adding the key hash column if the table has lookup keys."""
        df = df.to(self.schema)
        return (
            df.withColumn(_KEY_HASH, F.xxhash64(*self.lookup_keys))
            if self.lookup_keys
            else df
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        outdated: DataFrame | None = None,
        gather: bool = True,
        onwards: bool = False,
    ) -> "Rewrite":
        """Plan an upsert of ``df``, matching existing rows on ``keys`` and the partition column.

        To delete rows as well, pass the key and partition of every changed row, including those in ``df``, as
        ``replaced``. Rows in ``replaced`` but not in ``df`` are deleted. If some are known not to be in the table,
        pass the rest as ``outdated`` to match only those; ``replaced`` then needs no key columns. With
        ``onwards``, ``outdated`` has one row per key, which matches that key in its partition and in all
        later partitions.
        """
        join_keys = list(dict.fromkeys([*keys, self.partition]))
        changes = df if replaced is None else replaced
        existing_partitions = self.stored_partitions()
        affected_partitions = (
            existing_partitions & self.partitions_of(changes)
            if existing_partitions
            else set()
        )
        if not affected_partitions:
            return Rewrite(self, df, gather=gather)
        deletes = changes if outdated is None else outdated
        retained = anti_join(
            self.read(affected_partitions),
            deletes,
            join_keys,
            onwards=self.partition if onwards else None,
        )
        return Rewrite(
            self, df, retained, supersedes=sorted(affected_partitions), gather=gather
        )

    def append(self, df: DataFrame) -> "Rewrite":
        """Plan an append of ``df`` without rewriting existing rows. A table that uses this must be append-only."""
        return Rewrite(self, df, load_id=f"n{uuid.uuid4().hex}")

    def stored_partitions(self) -> set[str]:
        """Return the values of the existing partition directories."""
        prefix = f"{self.partition}="
        names = [
            name
            for name in Folder(self.spark, self.path).names()
            if not name.startswith(("_", "."))
        ]
        if not all(name.startswith(prefix) for name in names):
            raise ConfigurationError(
                f"{self.path} must be partitioned by {self.partition} to be updated."
            )
        return {name.removeprefix(prefix) for name in names}

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        schema = StructType(list(self.schema)).add(_KEY_HASH, COUNT)
        selected_partitions = self.stored_partitions()
        if partitions is not None:
            selected_partitions.intersection_update(partitions)
        if not selected_partitions:
            return create_literal_df(self.spark, [], schema)
        paths = [
            f"{self.path}/{self.partition}={value}"
            for value in sorted(selected_partitions)
        ]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class Rewrite:
    """A planned partition rewrite: the new ``rows`` plus the existing rows in ``kept``, which are not shuffled.

    Partitions in ``supersedes`` are removed even if no rows replace them. With a ``load_id``, rows are appended to
    a new subdirectory of that name in each partition. ``gather`` rebalances ``rows`` to avoid small files.
    """

    table: PartitionedTable
    rows: DataFrame
    kept: DataFrame | None = None
    supersedes: Sequence[str] = ()
    load_id: str | None = None
    gather: bool = True


@dataclass(frozen=True)
class _StagedRewrite:
    """The journal entry for a staged rewrite. Partitions and loads are identified by directory name."""

    staged_path: str
    table_path: str
    emptied: Sequence[str]
    load: str | None


def commit_once(
    spark: SparkSession,
    journal_path: str,
    plan_rewrites: Callable[[], Sequence[Rewrite]],
) -> None:
    """Apply the rewrites returned by ``plan_rewrites`` exactly once per journal directory, even on repeated calls.

    ``plan_rewrites`` is only called before the tables are modified, so it can safely read them.
    """
    journal = Folder(spark, journal_path)
    if journal.read_record("published.json") is not None:
        return
    staged = journal.read_record("staged.json")
    if staged is None:
        staged = [
            asdict(_stage(rewrite, journal.new_scratch()))
            for rewrite in plan_rewrites()
        ]
        journal.write_record("staged.json", staged)
    for index, entry in enumerate(staged):
        _publish(
            spark, _StagedRewrite(**entry), Folder(spark, journal / f"replaced/{index}")
        )
    journal.write_record("published.json", [entry["table_path"] for entry in staged])
    journal.discard_scratch()


def write_low_cardinality_partitions(
    df: DataFrame, path: str, column: str, cardinality: int
) -> None:
    """Write ``df`` partitioned by a low-cardinality ``column`` with ``cardinality`` distinct values.

    Each task keeps one file open per value instead of sorting. The row group size is divided among those files,
    so together they buffer as much as a single file would.
    """
    conf = df.sparkSession.conf
    previous_limit = conf.get(_OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    conf.set(_OPEN_FILES_SETTING, cardinality + 1)
    try:
        options = {
            "partitionOverwriteMode": "static",
            "parquet.block.size": _ROW_GROUP_BYTES // cardinality,
        }
        df.write.options(**options).parquet(path, "overwrite", column, COMPRESSION)
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_limit)


def _stage(rewrite: Rewrite, path: str) -> _StagedRewrite:
    table = rewrite.table
    partition_cols = [table.partition]
    sort_cols = []
    options = {}
    if table.lookup_keys:
        sort_cols = [_KEY_HASH]
        options = {"parquet.page.row.count.limit": _PAGE_ROWS}
    df = table.as_stored(rewrite.rows)
    if rewrite.gather:
        df = df.hint("rebalance", *(sort_cols or partition_cols))
    if rewrite.kept is not None:
        df = df.union(table.as_stored(rewrite.kept))
    if rewrite.load_id is not None:
        df = df.withColumn("load_id", F.lit(rewrite.load_id))
        partition_cols = [*partition_cols, "load_id"]
    df.sortWithinPartitions(*partition_cols, *sort_cols).write.options(
        **options
    ).parquet(path, "append", partition_cols, COMPRESSION)

    superseded = {f"{table.partition}={value}" for value in rewrite.supersedes}
    emptied = sorted(superseded.difference(Folder(table.spark, path).names()))
    return _StagedRewrite(
        path, table.path, emptied, rewrite.load_id and f"load_id={rewrite.load_id}"
    )


def _publish(spark: SparkSession, staged: _StagedRewrite, archive_dir: Folder) -> None:
    """Move the remaining staged directories into the table. Any no longer in staging are already published."""
    staging_dir = Folder(spark, staged.staged_path)
    table_dir = Folder(spark, staged.table_path)
    for partition in (name for name in staging_dir.names() if "=" in name):
        _swap(
            partition if staged.load is None else f"{partition}/{staged.load}",
            staging_dir,
            table_dir,
            archive_dir,
        )
    for partition in staged.emptied:
        table_dir.move(partition, archive_dir)


def _swap(
    name: str, staging_dir: Folder, table_dir: Folder, archive_dir: Folder
) -> None:
    table_dir.move(name, archive_dir)
    staging_dir.move(name, table_dir)
