"""Executor-side histogram building for gradient-boosted trees: residual sums per node and bin or indicator.

One-hot indicators are stored and summed sparsely, so the cost per row is independent of the number of categories.
"""

import gc
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# The interpreter may freeze a few hundred objects on its own; a worker's imports create tens of thousands.
_STARTUP_FREEZE_THRESHOLD = 1_000


class Split(NamedTuple):
    """A tree split: rows in ``node`` go to ``left`` if their bin or indicator is at most ``bin``, else to ``left + 1``."""

    node: int
    feature: int
    bin: int
    left: int


class Block(NamedTuple):
    """A contiguous batch of a task's rows, sorted by the first feature in the run-length encoded ``slots``.

    ``slots`` and ``bins`` have one array row per feature. A slot of -1 means that no indicator is set.
    """

    slots: np.ndarray
    run_rows: np.ndarray
    bins: np.ndarray
    keys: np.ndarray
    residuals: np.ndarray


class Level(NamedTuple):
    """A partially grown tree whose ``nodes`` are split next.

    ``totals`` holds their row counts and residual sums, and is None at the root, where they are not yet known.
    """

    splits: Sequence[Split]
    nodes: range
    totals: np.ndarray | None
    indicators: int
    bins: int
    seed: int
    row_share: float
    feature_share: float

    @property
    def binned(self) -> np.ndarray:
        """Offsets of the nodes that need bin histograms: the root, or the smaller node of each sibling pair."""
        if self.totals is None:
            return np.zeros(1, np.intp)
        return np.arange(0, len(self.nodes), 2) + self.totals[0].reshape(-1, 2).argmin(
            axis=1
        )

    def offers(self, node_offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return a mask of the ``features`` sampled for the nodes at ``node_offsets`` in this level."""
        return bernoulli_sample_mask(
            ((node_offsets + self.nodes.start + 1) << 32) + features,
            self.seed,
            self.feature_share,
        )


class LevelHistograms(NamedTuple):
    """Row counts and residual sums per (binned node, numeric feature, bin), and per indicator key.

    A key is ``slot * len(level.nodes) + node_offset``.
    """

    by_bin: np.ndarray
    keys: np.ndarray
    by_key: np.ndarray


def bernoulli_sample_mask(keys: np.ndarray, seed: int, fraction: float) -> np.ndarray:
    """Sample each key with probability ``fraction``, deterministically across processes (SplitMix64)."""
    hashes = keys.astype(np.uint64) + np.uint64(seed)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))


def compute_split_gains(child: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Return the reduction in squared error from splitting ``child`` off its parent, ``whole``.

    Both arrays hold row counts at index 0 and residual sums at index 1.
    """
    sibling = whole - child
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            child[0]
            * sibling[0]
            / whole[0]
            * (child[1] / child[0] - sibling[1] / sibling[0]) ** 2
        )
    return np.where(gain > 0, gain, 0.0)


def argmax_by_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of each group's highest score, breaking ties by first occurrence."""
    order = np.lexsort((-scores, groups))
    return order[np.unique(groups[order], return_index=True)[1]]


def after_tree(
    block: Block, splits: Sequence[Split], steps: np.ndarray, indicators: int
) -> Block:
    """Return the block with each row's leaf value in ``steps`` subtracted from its residual."""
    return block._replace(
        residuals=block.residuals
        - steps.take(_assign_rows_to_nodes(block, splits, indicators))
    )


def task_sums(blocks: Iterable[Block], level: Level) -> list[LevelHistograms]:
    """Return the merged histograms of a task's blocks, or an empty list if it has none."""
    _freeze_imports()
    histograms = [compute_level_histograms(block, level) for block in blocks]
    return [merge_histograms(histograms)] if histograms else []


def compute_level_histograms(block: Block, level: Level) -> LevelHistograms:
    """Compute one block's partial histograms for finding the best split of every node in a level."""
    num_nodes = len(level.nodes)
    node_ids = _assign_rows_to_nodes(block, level.splits, level.indicators)
    # Bucket 0 collects the rows that are not sampled for this tree or are already in a final leaf.
    is_active = (node_ids >= level.nodes.start) & bernoulli_sample_mask(
        block.keys, level.seed, level.row_share
    )
    node_buckets = (node_ids - level.nodes.start + 1) * is_active

    def build_histogram(
        flat_indices: np.ndarray,
        residuals: np.ndarray,
        num_groups: int,
        num_buckets: int,
    ) -> np.ndarray:
        counts_and_sums = [
            np.bincount(flat_indices, weights, num_groups * num_buckets)
            for weights in (None, residuals)
        ]
        return np.array(counts_and_sums, float).reshape(2, num_groups, num_buckets)

    num_runs = len(block.run_rows)
    flat_indices = np.repeat(np.arange(num_runs) * (num_nodes + 1), block.run_rows)
    flat_indices += node_buckets
    by_run = build_histogram(flat_indices, block.residuals, num_runs, num_nodes + 1)[
        :, :, 1:
    ].swapaxes(1, 2)

    binned_offsets = level.binned.tolist()
    in_binned_node = np.zeros(len(node_buckets), bool)
    for offset in binned_offsets:
        in_binned_node |= node_buckets == offset + 1
    row_indices = np.flatnonzero(in_binned_node)
    bin_starts = ((node_buckets.take(row_indices) - 1) // 2).astype(
        np.intp
    ) * level.bins
    residuals = block.residuals.take(row_indices)
    by_bin = [
        build_histogram(
            bin_starts + bins.take(row_indices),
            residuals,
            len(binned_offsets),
            level.bins,
        )
        for bins in block.bins
    ]
    return LevelHistograms(
        np.stack(by_bin, axis=2), *_compute_indicator_sums(block, level, by_run)
    )


def merge_histograms(parts: Iterable[LevelHistograms]) -> LevelHistograms:
    """Merge partial histograms by adding their row counts and residual sums."""
    by_bin, keys, by_key = zip(*parts)
    keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    return LevelHistograms(
        sum(by_bin),
        keys,
        np.stack(
            [np.bincount(key_indices, stat, len(keys)) for stat in np.hstack(by_key)]
        ),
    )


def _freeze_imports() -> None:
    """Once per worker, exclude already loaded objects from the garbage collection that runs after every task.

    Traversing all imported modules takes longer than a pass over a block and delays the next task.
    """
    if gc.get_freeze_count() < _STARTUP_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _assign_rows_to_nodes(
    block: Block, splits: Sequence[Split], indicators: int
) -> np.ndarray:
    node_ids = np.zeros(len(block.keys), np.min_scalar_type(2 * len(splits) + 1))
    for split in splits:
        if split.feature >= indicators:
            goes_right = block.bins[split.feature - indicators] > split.bin
        else:
            run_mask = (block.slots == split.feature).any(axis=0)
            goes_right = (
                np.repeat(run_mask, block.run_rows)
                if run_mask.any()
                else np.zeros(1, bool)
            )
        child_offsets = goes_right.view(np.uint8) + node_ids.dtype.type(
            split.left - split.node
        )
        node_ids += (node_ids == split.node).view(np.uint8) * child_offsets
    return node_ids


def _compute_indicator_sums(
    block: Block, level: Level, by_run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and sums of the indicators that are still candidates for the best split.

    A slot of the leading feature is fully contained in this block unless it is the block's first or last. These
    interior slots are compared locally, and the task emits only the best candidates among them.
    """
    num_nodes = len(level.nodes)
    slots, slot_indices = np.unique(block.slots, return_inverse=True)
    slot_indices = slot_indices.reshape(block.slots.shape)
    node_offsets, run_indices = np.nonzero(by_run[0])
    flat_indices = (slot_indices[:, run_indices] * num_nodes + node_offsets).ravel()
    sums = [
        np.bincount(
            flat_indices,
            np.tile(stat[node_offsets, run_indices], len(slot_indices)),
            len(slots) * num_nodes,
        )
        for stat in by_run
    ]
    sums = np.stack(sums).reshape(2, len(slots), num_nodes)
    is_candidate = (
        (sums[0] > 0)
        & (slots[:, None] >= 0)
        & level.offers(np.arange(num_nodes), slots[:, None])
    )

    interior_indices = np.unique(slot_indices[0])[1:-1]
    if len(interior_indices):
        interior_sums = sums[:, interior_indices]
        is_eligible = is_candidate[interior_indices]
        is_best = np.zeros_like(is_eligible)
        if level.totals is None:
            # The gain is convex in the residual sum, so for equal row counts it peaks at the minimum or maximum sum.
            for sign in (-1, 1):
                is_best[
                    argmax_by_group(
                        interior_sums[0, :, 0],
                        np.where(is_eligible, sign * interior_sums[1], -np.inf)[:, 0],
                    )
                ] = True
        else:
            is_best[
                (
                    compute_split_gains(interior_sums, level.totals[:, None])
                    * is_eligible
                ).argmax(axis=0),
                np.arange(num_nodes),
            ] = True
        is_candidate[interior_indices] = is_best & is_eligible
    candidate_indices, node_offsets = np.nonzero(is_candidate)
    return (
        slots[candidate_indices].astype(np.int64) * num_nodes + node_offsets,
        sums[:, candidate_indices, node_offsets],
    )
