"""Near-duplicate text detection using SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant that is within floor(r / 2) bits of the first and
ceil(r / 2) bits of the second. Each distinct fingerprint therefore emits the variants in its Hamming ball, the
variants are shuffled, and fingerprints that collide on a variant are linked.

A ball of radius 2 has 2,081 variants, which would be larger than the text itself. Variants are therefore bucketed
by XOR-folding them to a few bits (the ``cell`` column). Folding is linear, so all variants of a fingerprint in one
bucket are shuffled as a single row and expanded afterwards. Flipping a bit always changes the bucket, which limits
skew even for large clusters of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.groups import find_local_roots, with_component_id
from fuelcast.llm.rows import (
    hash_columns,
    select_one_per_key,
    make_unique_column_name,
    sanitize_text,
)
from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize

_FINGERPRINT_BITS = 64
_ROW_KEY_COLUMNS = ("doc_id", "text")
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings: ``shingle_words`` words per shingle, and a Hamming distance of at most ``max_distance``.

    ``cell_variants`` limits how many variants a task holds in memory at once. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    cell_variants: int = 2**21

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 6:
            raise ConfigurationError(
                "shingle_words must be positive, and max_distance between 0 and 6."
            )


def fingerprint(
    settings: SimHashSettings = SimHashSettings(), column: str = "text"
) -> Column:
    """Return the 64-bit SimHash as a long. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A to Z are lower-cased, and duplicate shingles all count. Text
    shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(text.as_py(), settings) for text in texts),
                "<i8",
            )
        )

    return simhash(sanitize_text(column).cast("binary"))


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and blank texts are linked like any others. Duplicate rows are preserved. The minimum ignores nulls, so
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(settings).alias("node"))
    )
    return _assign_components(fingerprints, settings).select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the minimum id (nulls last, ties broken by hash)."""
    fingerprints = materialize(
        docs.select(
            "doc_id",
            hash_columns(*_ROW_KEY_COLUMNS).alias("key"),
            fingerprint(settings).alias("node"),
        )
    )
    representatives = (
        _assign_components(fingerprints, settings)
        .where("doc_id <=> component_id")
        .groupBy("component", "key")
        .agg(F.count("*").alias("repeats"))
        .groupBy(F.col("component").alias("fact"))
        .agg(F.min(F.struct("key", "repeats")).alias("first"))
    )
    component_col = make_unique_column_name(docs, "component")
    return select_one_per_key(
        docs,
        hash_columns(*_ROW_KEY_COLUMNS),
        materialize(representatives.select("fact", "first.*")),
        component_col,
    ).drop(component_col)


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have a long column ``node``. The edges span each component instead of listing every pair.
    """
    nodes = materialize(fingerprints.select("node").distinct())
    masks = _build_hamming_masks((settings.max_distance + 1) // 2)
    # For each mask, a bucket receives variants from only one source bucket, so this bounds its variant count.
    bucket_bits = _choose_bucket_bits(
        nodes, max(1, settings.cell_variants // len(masks))
    )
    masks = masks[np.argsort(_xor_fold(masks, bucket_bits), kind="stable")]
    folded_masks = _xor_fold(masks, bucket_bits)

    def link_bucket(bucket_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket_nodes = np.sort(table["node"].to_numpy()).view(np.uint64)
        required_folds = _xor_fold(bucket_nodes, bucket_bits) ^ np.int64(
            bucket_key[0].as_py()
        ).view(np.uint64)
        starts = np.searchsorted(folded_masks, required_folds)
        ends = np.searchsorted(folded_masks, required_folds, "right")
        counts = ends - starts
        source_indices = np.repeat(np.arange(len(bucket_nodes)), counts)
        flip_masks = masks[
            np.arange(len(source_indices)) + np.repeat(ends - np.cumsum(counts), counts)
        ]
        roots = bucket_nodes[
            find_local_roots(
                len(bucket_nodes),
                *_colliding_pairs(
                    bucket_nodes, source_indices, flip_masks, settings.max_distance
                ),
            )
        ]
        is_non_root = roots != bucket_nodes
        return pa.table(
            {
                "node": bucket_nodes[is_non_root].view(np.int64),
                "other": roots[is_non_root].view(np.int64),
            }
        )

    xor_offsets = F.explode(F.lit(np.unique(folded_masks).view(np.int64)))
    exploded = nodes.select(
        "node", _fold_fingerprint(bucket_bits).alias("home")
    ).select("node", "home", xor_offsets.alias("step"))
    return (
        exploded.select("node", F.col("home").bitwiseXOR(F.col("step")).alias("cell"))
        .repartition(task_count(nodes.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(link_bucket, "node long, other long")
    )


def _assign_components(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    return with_component_id(
        fingerprints, link_fingerprints(fingerprints, settings), "doc_id"
    )


def _compute_simhash(text: bytes, settings: SimHashSettings) -> bytes:
    num_shingles = 0
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for shingles in batched(
        _iter_shingles(text, settings.shingle_words), _SHINGLES_PER_BATCH
    ):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)),
            "<u8",
            len(shingles),
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(shingles)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )


def _build_hamming_masks(radius: int) -> np.ndarray:
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    shifted = values[:, None] >> np.arange(0, _FINGERPRINT_BITS, bits, dtype=np.uint64)
    return np.bitwise_xor.reduce(shifted, axis=1) & np.uint64(2**bits - 1)


def _fold_fingerprint(bits: int) -> Column:
    fold_expr = " ^ ".join(
        f"shiftrightunsigned(node, {shift})"
        for shift in range(0, _FINGERPRINT_BITS, bits)
    )
    return F.expr(
        f"({fold_expr}) & shiftrightunsigned(-1L, {_FINGERPRINT_BITS - bits})"
    )


def _choose_bucket_bits(nodes: DataFrame, max_bucket_size: int) -> int:
    """Choose a bit width that gives a few buckets per task and at most ``max_bucket_size`` fingerprints per bucket."""
    bits = max(
        4 * task_count(nodes.sparkSession), nodes.count() // max_bucket_size
    ).bit_length()
    while (
        bits < _FINGERPRINT_BITS
        and not nodes.groupBy(_fold_fingerprint(bits))
        .count()
        .where(F.col("count") > max_bucket_size)
        .isEmpty()
    ):
        bits += 1
    return bits


def _colliding_pairs(
    fingerprints: np.ndarray,
    source_indices: np.ndarray,
    flip_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each variant's source fingerprint with one anchor fingerprint within ``max_distance // 2`` of the variant.

    The anchor is close enough to connect the fingerprints that share the variant, avoiding an all-pairs comparison.
    """
    variants = fingerprints[source_indices] ^ flip_masks
    inner_ball_indices = np.flatnonzero(
        np.bitwise_count(flip_masks) <= max_distance // 2
    )
    anchor_variants, first_indices = np.unique(
        variants[inner_ball_indices], return_index=True
    )
    match_indices = pd.Index(anchor_variants).get_indexer(variants)
    anchors = source_indices[inner_ball_indices[first_indices]][
        match_indices[match_indices >= 0]
    ]
    candidates = source_indices[match_indices >= 0]
    left, right = np.divmod(
        np.unique((anchors * len(fingerprints) + candidates)[anchors != candidates]),
        len(fingerprints),
    )
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[within_distance], right[within_distance]
