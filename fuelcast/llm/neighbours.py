"""Approximate nearest neighbours by stable projections (Sun, Wang, Qin, Zhang and Lin, VLDB 2014).

Every vector is projected onto a few Gaussian directions. A pair's squared projected distance is then its squared
true distance times a chi-square variable. A search walks a kd-tree over the projections, nearest first, and
measures each candidate exactly. It stops when a vector nearer than its current k-th would, by the chi-square law,
almost surely have turned up already.

The top of the tree is fitted on a sample and cuts space into cells; a task builds the rest for one part of a cell.
A query first searches a part of its own cell, and then goes only to the parts that the stopping test leaves in
reach. Queries are shuffled and streamed in blocks, never broadcast, so there may be any number of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.batches import iter_run_bounds, build_list_array, lengths_to_offsets
from fuelcast.llm.kdtree import KdTree
from fuelcast.llm.rows import hash_columns, deterministic_uniform
from fuelcast.llm.vectors import as_matrix, group_by_dimension, is_valid_vector
from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize

# Equal vectors may be projected a rounding error apart; relative to their squared length it stays below this.
_ROUNDING_TOLERANCE = 1e-24
# Likewise for the error of a squared distance that is worked out from a dot product.
_CANCELLATION_TOLERANCE = 1e-10
_QUERIES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Each true neighbour is found with a probability of at least ``confidence``.

    ``projections`` is even; more of them sharpen the stopping test but blunt the tree. The cells are fitted on
    about ``sample_size`` vectors. A task holds about ``part_size`` vectors at a time, and measures them
    ``leaf_size`` at a time.
    """

    projections: int = 12
    confidence: float = 0.99
    sample_size: int = 100_000
    part_size: int = 16_384
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if self.projections < 2 or self.projections % 2 or not 0 < self.confidence < 1:
            raise ConfigurationError(
                "projections must be even and positive, and confidence must lie in (0, 1)."
            )


def chi_square_quantile(degrees: int, probability: float) -> float:
    """The value that a chi-square variable with even ``degrees`` of freedom stays below with ``probability``."""

    def below(value: float) -> float:
        half = value / 2
        return 1 - sum(
            math.exp(term * math.log(half) - half - math.lgamma(term + 1))
            for term in range(degrees // 2)
        )

    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class ProjectionIndex:
    """All usable rows of ``vectors``, ready to be searched by Euclidean distance.

    A row takes no part, here or as a query, if its ``vec_id`` is null or its ``embedding`` is null, zero or has a
    null or non-finite component. Repeated rows are separate candidates.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        self._settings = settings
        self._tasks = task_count(vectors.sparkSession)
        points = materialize(
            _project_vectors(vectors, settings).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        count = points.count()
        sampled = points.filter(
            deterministic_uniform(settings.seed, "vec_id", "embedding") * count
            < settings.sample_size
        )
        sample = pc.list_flatten(
            sampled.select("projection").distinct().toArrow()["projection"]
        ).to_numpy()
        sample = np.unique(sample.reshape(-1, settings.projections), axis=0)
        self._tree = KdTree(
            sample, min(len(sample), max(self._tasks, -(-count // settings.part_size)))
        )

        located = points.withColumn("cell", self._cell())
        # Copies and crowds defeat median cuts, so a cell beyond its share is dealt out into several parts.
        share = min(
            settings.part_size, max(settings.leaf_size, 2 * count // self._tree.leaves)
        )
        # There is one row per cell, and there are fewer cells than twice the sample's size.
        self._parts = F.broadcast(
            materialize(
                located.groupBy("cell").agg(F.ceil(F.count("*") / share).alias("parts"))
            )
        )
        part = _partition_key(F.pmod(F.xxhash64("row"), "parts"))
        self._points = located.join(self._parts, "cell").select(
            "vec_id", "embedding", "projection", part
        )

    def search(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """The ``count`` nearest found for each row of ``queries``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact distance in double precision, and ties go to the smaller id. Candidates are the
        vectors of the query's length with another id than its own; it gets all of them if there are too few,
        and no row if there are none. A repeated query is answered once.
        """
        if count < 1:
            raise ConfigurationError("count must be positive.")
        distinct = _project_vectors(
            queries.select("vec_id", "embedding").distinct(), self._settings
        )
        keyed = distinct.withColumns(
            {"query": hash_columns("vec_id", "embedding"), "cell": self._cell()}
        )
        home = _partition_key(
            F.pmod(F.xxhash64("query"), F.coalesce("parts", F.lit(1)))
        )
        asking = materialize(
            keyed.join(self._parts, "cell", "left").select(
                "query", *distinct.columns, home
            )
        )

        at_home = materialize(
            self._visit(asking.withColumn("bound", F.lit(math.inf)), count)
        )
        bounds = at_home.groupBy("query").agg(
            F.when(F.count("*") == count, F.max("score")).alias("bound")
        )
        bounded = (
            asking.join(bounds, "query", "left")
            .na.fill({"bound": math.inf})
            .withColumnRenamed("part", "home")
        )
        travelling = (
            bounded.withColumn("cell", F.explode(self._cells_in_reach()))
            .join(self._parts, "cell")
            .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(
                "query",
                *distinct.columns,
                "bound",
                "home",
                _partition_key(F.col("number")),
            )
            .filter("part != home")
        )
        found = at_home.union(self._visit(travelling.drop("home"), count))
        ranked = found.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id")),
        )
        return ranked.filter(F.col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _cell(self) -> Column:
        tree = self._tree

        @F.arrow_udf("long")
        def locate(projections: pa.Array) -> pa.Array:
            return pa.array(tree.locate(as_matrix(projections)))

        # A key that cannot be null spares the joins a filter that would locate every vector twice.
        return F.coalesce(locate("projection"), F.lit(0))

    def _cells_in_reach(self) -> Column:
        tree = self._tree
        stretch = chi_square_quantile(
            self._settings.projections, self._settings.confidence
        )

        def cells_of(point: np.ndarray, bound: float) -> list[int]:
            reach = _compute_squared_search_radius(point, bound, stretch)
            return [
                cell
                for _, cell in takewhile(
                    lambda entry: entry[0] <= reach, tree.nearest_leaves(point)
                )
            ]

        @F.arrow_udf("array<long>")
        def in_reach(projections: pa.Array, bounds: pa.Array) -> pa.Array:
            return pa.array(
                map(cells_of, as_matrix(projections), bounds.to_pylist()),
                pa.list_(pa.int64()),
            )

        return in_reach("projection", "bound")

    def _visit(self, visits: DataFrame, count: int) -> DataFrame:
        """Search each ``part`` for the queries that visit it. Its points come first, as they have no ``query``."""
        settings = self._settings
        schema = "query binary, query_id long, vec_id long, score double"
        return (
            self._points.unionByName(visits, allowMissingColumns=True)
            .repartition(self._tasks, "part")
            .sortWithinPartitions("part", "query")
            .mapInArrow(
                lambda batches: _search_partitions(batches, count, settings), schema
            )
        )


class _TopKBuffer:
    """The nearest found so far for each of a block of queries. A place that is still free has score NaN."""

    def __init__(self, bounds: np.ndarray, count: int) -> None:
        self.bounds = bounds.copy()
        self.ids = np.zeros((len(bounds), count), np.int64)
        self.scores = np.full((len(bounds), count), np.nan)

    def offer(self, askers: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Admit the measured candidates that rank high enough, and tighten the bounds of full lists."""
        within = scores <= self.bounds[askers]
        changed = np.unique(askers[within])
        count = self.ids.shape[1]
        askers = np.append(np.repeat(changed, count), askers[within])
        ids = np.append(self.ids[changed], ids[within])
        scores = np.append(self.scores[changed], scores[within])
        order = np.lexsort((ids, scores, askers))
        best = order[
            np.searchsorted(askers[order], changed)[:, None] + np.arange(count)
        ]
        self.ids[changed], self.scores[changed] = ids[best], scores[best]
        self.bounds[changed] = np.fmin(self.bounds[changed], self.scores[changed, -1])


class _IndexPartition:
    """The vectors of one part, stored leaf by leaf under their own kd-tree."""

    def __init__(self, points: pa.Table, settings: IndexSettings) -> None:
        ids = points["vec_id"].to_numpy()
        projections = as_matrix(points["projection"])
        size = settings.leaf_size
        self._stretch = chi_square_quantile(settings.projections, settings.confidence)
        leaves = KdTree(projections, -(-len(points) // size)).locate(projections)
        order = np.lexsort((ids, leaves))
        self._ids = ids[order]
        self._projections = projections[order]
        self._vectors = as_matrix(points["embedding"].take(order))
        # Copies all land in one leaf, which is then cut into several.
        starts = [
            start
            for first, end in iter_run_bounds(leaves[order])
            for start in range(first, end, size)
        ]
        self._leaves = list(map(slice, starts, [*starts[1:], None]))
        self._lows, self._highs = (
            edge.reduceat(self._projections, starts)
            for edge in (np.minimum, np.maximum)
        )

    def answer(self, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Each query's nearest vectors here that are not beyond its ``bound``.

        Every query takes its nearest leaf, then the next two, the next four and so on, until none is left in
        reach. All queries that want the same leaf in such a wave are served together.
        """
        vectors = as_matrix(queries["embedding"])
        points = as_matrix(queries["projection"])
        own_ids = queries["vec_id"].to_numpy()
        found = _TopKBuffer(queries["bound"].to_numpy(), count)
        to_boxes = np.square(
            np.clip(points[:, None], self._lows, self._highs) - points[:, None]
        ).sum(axis=2)
        waves = np.log2(to_boxes.argsort(kind="stable").argsort() + 1).astype(int)
        for wave in range(waves.max() + 1):
            for number, leaf in enumerate(self._leaves):
                askers = np.flatnonzero(waves[:, number] == wave)
                askers = askers[
                    to_boxes[askers, number]
                    <= _compute_squared_search_radius(
                        points[askers], found.bounds[askers], self._stretch
                    )
                ]
                if len(askers):
                    self._verify(
                        leaf,
                        askers,
                        own_ids[askers],
                        vectors[askers],
                        points[askers],
                        found,
                    )
        filled = ~np.isnan(found.scores)
        owners = queries.select(["query", "vec_id"]).take(filled.nonzero()[0])
        columns = [*owners.columns, found.ids[filled], found.scores[filled]]
        return pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    def _verify(
        self,
        leaf: slice,
        askers: np.ndarray,
        own_ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
        found: _TopKBuffer,
    ) -> None:
        ids = self._ids[leaf]
        held = self._vectors[leaf]
        bounds = found.bounds[askers]
        hopeless = _exceeds_distance_limits(
            points,
            self._projections[leaf],
            _compute_squared_search_radius(points, bounds, self._stretch),
        )
        hopeless |= _exceeds_distance_limits(vectors, held, np.square(bounds)) | (
            ids == own_ids[:, None]
        )
        # Only a smaller id can still enter a list that is full of the query's own copies.
        hopeless |= (found.scores[askers, -1:] == 0) & (ids > found.ids[askers, -1:])
        pairs = np.argwhere(~hopeless)
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            rows, columns = pairs[start : start + _PAIRS_PER_BATCH].T
            found.offer(
                askers[rows],
                ids[columns],
                np.sqrt(np.square(held[columns] - vectors[rows]).sum(axis=1)),
            )


def _exceeds_distance_limits(
    left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Which squared distances from ``left`` to ``right`` exceed the left row's limit, whatever the rounding."""
    lefts, rights = (
        np.einsum("ij,ij->i", side, side) * (1 - _CANCELLATION_TOLERANCE)
        for side in (left, right)
    )
    return rights - 2 * left @ right.T > (limits - lefts)[:, None]


def _search_partitions(
    batches: Iterator[pa.RecordBatch], count: int, settings: IndexSettings
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in iter_run_bounds(batch["part"].to_numpy())
    )
    for _, of_part in groupby(runs, lambda run: run["part"][0].as_py()):
        points: list[pa.RecordBatch] = []
        part = None
        for run in of_part:
            first_query = run["query"].null_count
            if first_query:
                points.append(run[:first_query])
            if points and first_query < len(run):
                part = part or _IndexPartition(pa.Table.from_batches(points), settings)
                for start in range(first_query, len(run), _QUERIES_PER_BATCH):
                    yield part.answer(run[start : start + _QUERIES_PER_BATCH], count)


def _compute_squared_search_radius(
    points: np.ndarray, bounds: np.ndarray | float, stretch: float
) -> np.ndarray:
    """The squared projected distance from each point beyond which a vector within its bound is unlikely to lie."""
    return stretch * bounds * bounds + _ROUNDING_TOLERANCE * np.square(points).sum(
        axis=-1
    )


def _partition_key(number: Column) -> Column:
    return F.xxhash64("cell", number, F.size("embedding")).alias("part")


def _project_vectors(vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    usable = vectors.filter(is_valid_vector() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding"
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in group_by_dimension(batches):
            directions = np.random.default_rng(settings.seed).standard_normal(
                (matrix.shape[1], settings.projections)
            )
            offsets = np.arange(len(batch) + 1) * settings.projections
            yield batch.append_column(
                "projection", build_list_array((matrix @ directions).ravel(), offsets)
            )

    element = usable.schema["embedding"].dataType.elementType.simpleString()
    return usable.mapInArrow(
        project, f"vec_id long, embedding array<{element}>, projection array<double>"
    )
