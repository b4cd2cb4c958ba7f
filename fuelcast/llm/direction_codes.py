"""4-bit scalar quantization of unit vectors, used to prune candidate pairs without shuffling full vectors.

Each code also stores its quantization error. By the triangle inequality, two codes therefore give a lower
bound on the distance between the original unit vectors.
"""

import numpy as np
import pyarrow as pa

from fuelcast.llm.vectors import l2_normalize

# Components are quantized to integers in [-7, 7].
_QUANTIZATION_LEVELS = 7
# Unit vectors are at most 2 apart, so the error fits in one byte at this resolution.
_ERROR_STEP = 1 / 127
# Allows for float32 rounding error when comparing codes.
_TOLERANCE = 1e-3


def encode_directions(vectors: np.ndarray) -> pa.Array:
    """Encode each row as an error byte (rounded up) followed by two components per byte. Rows must be nonzero."""
    unit_vectors = np.pad(l2_normalize(vectors), [(0, 0), (0, vectors.shape[1] % 2)])
    quantized = np.rint(
        unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
        * _QUANTIZATION_LEVELS
    )
    errors = np.ceil(
        np.linalg.norm(unit_vectors - l2_normalize(quantized), axis=1) / _ERROR_STEP
    ).astype(np.uint8)
    nibbles = (quantized + _QUANTIZATION_LEVELS).astype(np.uint8)
    codes = np.column_stack([errors, nibbles[:, ::2] << 4 | nibbles[:, 1::2]])
    return pa.array(map(bytes, codes), pa.binary())


def may_have_neighbour(
    codes: pa.Array | pa.ChunkedArray, max_distance: float
) -> np.ndarray:
    """Return a mask of the codes whose unit vector may be within ``max_distance`` of another.

    All codes must have the same length. There may be a few false positives, but no false negatives.
    """
    packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    decoded = l2_normalize(
        np.hstack([packed[:, 1:] >> 4, packed[:, 1:] & 15]).astype(np.float32)
        - _QUANTIZATION_LEVELS
    )
    radii = (packed[:, 0] * _ERROR_STEP + max_distance / 2).astype(np.float32)
    is_candidate = (
        2 * (decoded @ decoded.T) + np.square(radii + radii[:, None]) >= 2 - _TOLERANCE
    )
    np.fill_diagonal(is_candidate, False)
    return is_candidate.any(axis=1)
