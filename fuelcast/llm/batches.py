"""Task-local helpers for slicing Arrow arrays into bounded batches and regrouping their values."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_bounded_slices(
    arrays: Iterable[pa.Array], target_size: int
) -> Iterator[pa.Array]:
    """Yield even slices of string or list arrays, about ``target_size`` bytes or elements each. No value is split."""
    for array in arrays:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(array).fill_null(0).to_numpy())
        total_size = max(int(offsets[-1]), 1)
        for start, end in iter_run_bounds(
            offsets[:-1] * -(-total_size // target_size) // total_size
        ):
            yield array[start:end]
    # The Python worker is reused across tasks and would otherwise retain its peak memory while idle.
    pa.default_memory_pool().release_unused()


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end index of each run of consecutive equal values."""
    if len(values):
        boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        yield from zip([0, *boundaries], [*boundaries, len(values)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into a single list."""
    return build_list_array(lists.values, lists.offsets.to_numpy()[offsets])
