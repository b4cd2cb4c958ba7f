"""Log-structured state that micro-batches append to without a full read or rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast.schemas import COUNT
from fuelcast.sources.files import Folder
from fuelcast.sources.updates import PartitionedTable, Rewrite


class IncrementalStateTable:
    """A table of partial results, one numbered ``load`` partition per micro-batch, merged on read by ``combine``.

    ``combine`` must be associative: combining parts of its input first must not change the result. Once the loads
    after a given load total at least half its size, it and all later loads are compacted into the new one. This
    keeps both the number of loads and the number of rewrites per row logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = PartitionedTable(
            spark, path, StructType(list(schema)).add("load", COUNT), "load", keys
        )
        self._columns = schema.names
        self._combine = combine

    def read(self) -> DataFrame:
        """Return the full merged state."""
        return self._settled(self._table.read())

    def find(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the state for the keys in ``lookup_keys``. The result may also include other keys."""
        return (
            self._settled(self._table.find(lookup_keys))
            if self._loads()
            else self.read()
        )

    def add(self, df: DataFrame, combined: bool = False) -> Rewrite:
        """Return a rewrite that adds the partial results in ``df``. Set ``combined`` if they are already merged."""
        load_ids = self._loads()
        folder = Folder(self._table.spark, self._table.path)
        sizes = [folder.size(f"load={load_id}") for load_id in load_ids]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            len(load_ids),
        )
        next_load_id = F.lit(int(load_ids[-1]) + 1 if load_ids else 0)
        partials = (
            df.select(*self._columns)
            .withColumn("load", next_load_id)
            .union(self._table.read(load_ids[compact_from:]))
        )
        new_load = (
            partials
            if combined and not load_ids[compact_from:]
            else self._combine(partials)
        )
        return Rewrite(
            self._table,
            new_load.select(*self._columns).withColumn("load", next_load_id),
            supersedes=load_ids[compact_from:],
        )

    def _loads(self) -> list[str]:
        return sorted(self._table.stored_partitions(), key=int)

    def _settled(self, partials: DataFrame) -> DataFrame:
        return (self._combine(partials) if len(self._loads()) > 1 else partials).select(
            *self._columns
        )
