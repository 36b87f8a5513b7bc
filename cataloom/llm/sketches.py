"""Quantized sketches of unit vectors (4 bits per component) for pruning dissimilar pairs.

A sketch stores a quantized direction and an upper bound on its quantization error. By the triangle
inequality, the distance between two vectors is at least the distance between their quantized
directions minus both error bounds. Pruning on this lower bound produces no false negatives.
"""

import math

import numpy as np

from cataloom.llm.polytopes import hadamard_transform

_MAX_LEVEL = 7
# The error bound is stored in one byte as a multiple of this step size.
_STEP = 1 / 128
# Safety margin, well above the floating-point rounding error in a distance.
_MARGIN = 1e-5


def sketch_bytes(n_axes: int) -> int:
    """Return the size of a sketch in bytes."""
    return n_axes // 2 + 1


def sketch(vectors: np.ndarray) -> np.ndarray:
    """Encode each unit vector as a row of bytes.

    Vectors are rotated before quantization to spread large components across all dimensions.
    """
    n_axes = vectors.shape[1]
    signs = np.random.default_rng(0).choice([-1, 1], (n_axes, 1))
    rotated = hadamard_transform(vectors.T * signs).T / math.sqrt(n_axes)
    quantized = np.rint(
        _MAX_LEVEL * rotated / np.abs(rotated).max(axis=1, keepdims=True)
    )
    error_steps = np.ceil(
        (np.linalg.norm(rotated - _normalize_rows(quantized), axis=1) + _MARGIN) / _STEP
    )
    high_nibbles, low_nibbles = np.hsplit(quantized + _MAX_LEVEL, 2)
    return (
        np.column_stack([16 * high_nibbles + low_nibbles, error_steps])
        .astype(np.uint8)
        .view(np.int8)
    )


class Sketches:
    """Quantized directions and error bounds decoded from the output of `sketch`."""

    def __init__(self, packed: np.ndarray) -> None:
        unsigned = packed.view(np.uint8)
        self._directions = _normalize_rows(
            np.hstack(np.divmod(unsigned[:, :-1], 16)) - float(_MAX_LEVEL)
        )
        self._bounds = unsigned[:, -1] * _STEP

    def may_reach(self, cosine: float, left: slice, right: slice) -> np.ndarray:
        """Return a mask of candidate pairs, indexed by `[left, right]`.

        An entry is false only if the pair's similarity is guaranteed to be below `cosine`.
        """
        max_distance = (
            math.sqrt(2 - 2 * cosine) + self._bounds[left, None] + self._bounds[right]
        )
        return (
            self._directions[left] @ self._directions[right].T
            >= 1 - max_distance**2 / 2
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
