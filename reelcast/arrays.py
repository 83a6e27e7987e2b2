"""NumPy helpers for executor-side code."""

import numpy as np

# The two multipliers of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and in-row offset of each element of a flattened ragged array with lengths ``counts``."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into the flattened ``values``. The indices must be valid: skipping bounds checks halves the runtime."""
    return values.take(indices, mode="wrap")
