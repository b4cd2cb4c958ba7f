"""Byte-pair encoding (BPE) merges using a segment tree.

Each leaf corresponds to a byte position in a piece. The leaf at a token's start holds ``rank * width + position``
for the pair it forms with the next token, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves: those of the two merged tokens and of their left neighbour. A piece of n bytes therefore takes
O(n log n) time in the worst case.

Short pieces are merged in vectorized batches, with one tree per matrix row. A long piece would be a straggler in
such a batch, so it is merged separately with a scalar tree.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fuelcast.llm.batches import build_list_array, lengths_to_offsets

_NO_PAIR = 2**31
_NO_TOKEN = -1
_MAX_VECTORIZED_WIDTH = 128
_LEAVES_PER_BATCH = 2**16


class PieceMerger:
    """Encodes text pieces as token ids using a vocabulary's ``ranks``, which must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        # Unknown pairs get index -1, which selects the trailing _NO_PAIR sentinel.
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_PAIR])

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces that are already in the vocabulary skip merging."""
        vocab_indices = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        matched_rows = np.flatnonzero(vocab_indices >= 0)
        row_indices = [matched_rows]
        encoded_chunks = [
            build_list_array(
                self._token_ids[vocab_indices[matched_rows]],
                np.arange(len(matched_rows) + 1),
            )
        ]
        # Tree widths are powers of two, with at least one padding leaf.
        widths = 2 ** np.frexp(pc.binary_length(pieces).to_numpy())[1]
        for width in np.unique(widths[vocab_indices < 0]).tolist():
            bucket_rows = np.flatnonzero((widths == width) & (vocab_indices < 0))
            for rows in np.array_split(
                bucket_rows,
                min(
                    len(bucket_rows), -(-len(bucket_rows) * width // _LEAVES_PER_BATCH)
                ),
            ):
                merge = (
                    self._merge_in_step
                    if width <= _MAX_VECTORIZED_WIDTH
                    else self._merge_each
                )
                row_indices.append(rows)
                encoded_chunks.append(merge(pieces.take(rows), width))
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.concatenate(row_indices))
        )

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_in_step(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        positions = np.arange(width)
        lengths = pc.binary_length(pieces).to_numpy()
        ids = np.full((len(pieces), width), _NO_TOKEN)
        ids[positions < lengths[:, None]] = self._byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        ]
        # The linked list is circular, so both ends of a piece are adjacent to padding, which never forms a pair.
        prev_pos, next_pos = (
            np.tile(np.roll(positions, shift), (len(pieces), 1)) for shift in (1, -1)
        )
        trees = _build_trees(
            self._rank_pairs(ids, np.roll(ids, -1, axis=1)) * width + positions
        )

        rows = np.arange(len(pieces))
        while len(rows := rows[trees[rows, 1] < _NO_PAIR * width]):
            rank, pos = np.divmod(trees[rows, 1], width)
            left = prev_pos[rows, pos]
            removed_pos = next_pos[rows, pos]
            right = next_pos[rows, removed_pos]
            ids[rows, pos], ids[rows, removed_pos] = rank, _NO_TOKEN
            next_pos[rows, pos], prev_pos[rows, right] = right, pos
            _update_trees(trees, rows, removed_pos, _NO_PAIR)
            _update_trees(trees, rows, pos, self._rank_pairs(rank, ids[rows, right]))
            _update_trees(trees, rows, left, self._rank_pairs(ids[rows, left], rank))
        is_token = ids != _NO_TOKEN
        return build_list_array(
            ids[is_token].astype(np.int32), lengths_to_offsets(is_token.sum(axis=1))
        )

    def _merge_each(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        return pa.array(
            [self._merge_one(piece, width) for piece in pieces.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _merge_one(self, piece: bytes, width: int) -> list[int]:
        size, get_rank = len(piece), self._ranks.get
        ids = np.full(width, _NO_TOKEN)
        ids[:size] = self._byte_ids[np.frombuffer(piece, np.uint8)]
        leaves = self._rank_pairs(ids, np.roll(ids, -1)) * width + np.arange(width)
        tree = memoryview(_build_trees(leaves[None])[0])
        prev_pos = memoryview(np.arange(-1, size))
        next_pos = memoryview(np.arange(1, size + 1))

        while tree[1] < _NO_PAIR * width:
            rank, pos = divmod(tree[1], width)
            left, removed_pos = prev_pos[pos], next_pos[pos]
            right = next_pos[removed_pos]
            ids[pos], ids[removed_pos] = rank, _NO_TOKEN
            next_pos[pos], prev_pos[right] = right, pos
            _update_tree(tree, removed_pos, _NO_PAIR)
            _update_tree(
                tree,
                pos,
                (
                    get_rank(piece[pos : next_pos[right]], _NO_PAIR)
                    if right < size
                    else _NO_PAIR
                ),
            )
            if left >= 0:
                _update_tree(tree, left, get_rank(piece[left:right], _NO_PAIR))
        return ids[ids != _NO_TOKEN].tolist()


def _build_trees(leaves: np.ndarray) -> np.ndarray:
    """Build one segment tree per row. Node 1 is the root; node ``n`` is the minimum of nodes ``2n`` and ``2n + 1``."""
    levels = [leaves]
    while levels[0].shape[1] > 1:
        levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
    return np.hstack([levels[0], *levels])


def _update_trees(
    trees: np.ndarray, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
) -> None:
    width = trees.shape[1] // 2
    flat_trees = trees.ravel()
    row_offsets = rows * 2 * width
    nodes = positions + width
    min_values = ranks * width + positions
    for _ in range(width.bit_length() - 1):
        flat_trees[row_offsets + nodes] = min_values
        min_values = np.minimum(min_values, flat_trees[row_offsets + (nodes ^ 1)])
        nodes >>= 1
    flat_trees[row_offsets + 1] = min_values


def _update_tree(tree: memoryview, position: int, rank: int) -> None:
    width = len(tree) // 2
    node = position + width
    min_value = rank * width + position
    while node and tree[node] != min_value:
        tree[node] = min_value
        min_value = min(min_value, tree[node ^ 1])
        node >>= 1
