"""Stateless Poisson bootstrap sampling over pattern counts.

In a bootstrap sample of a large table, each row's draw count follows Poisson(1). Draws are derived from the pattern
hash, so they are deterministic across passes, regardless of partitioning or task retries.
"""

import math

import numpy as np

from reelcast.arrays import take_unchecked, ragged_indices, mix_hash64

# Patterns with more rows are sampled with a single multinomial draw, which is faster and has the same distribution.
MAX_ROWS_SAMPLED_INDIVIDUALLY = 64

# Probability of drawing a row 0, 1, 2, ... times, truncated where the sum reaches 1 in double precision.
_POISSON_PMF = np.array(
    [math.exp(-1) / math.factorial(n_draws) for n_draws in range(18)]
)
# CDF thresholds scaled to 32 bits. The probability of more than 13 draws is too small to represent at this precision.
_POISSON_THRESHOLDS = (np.cumsum(_POISSON_PMF[:13]) * 2.0**32).astype(np.uint32)
_N_COMMON_THRESHOLDS = 4

ROWS_PER_MASK = 64
# Few masks contain a row that exceeds this many thresholds.
_N_THRESHOLDS_FOR_ALL_MASKS = 5
_MASKS_IN_CACHE = 512
_BIT_WEIGHTS = (1, 2, 4, 8)
MASKS_PER_SAMPLE = 1 + len(_BIT_WEIGHTS)
# Enough masks for rows drawn up to four times, which covers all but 0.4 percent of rows.
N_COMMON_MASKS = 3


def generate_sample_keys(seed: int, n_samples: int) -> np.ndarray:
    """Generate one odd multiplier per sample, used to map a row hash to that sample's random number."""
    return (
        np.random.default_rng(seed).integers(1 << 32, size=n_samples, dtype=np.uint32)
        | 1
    )


def _uniform_to_poisson(uniform: np.ndarray) -> np.ndarray:
    """Convert uniformly distributed 32-bit integers to Poisson(1) counts."""
    draws = sum(
        (uniform >= threshold).view(np.uint8)
        for threshold in _POISSON_THRESHOLDS[:_N_COMMON_THRESHOLDS]
    )
    tail_indices = np.flatnonzero(draws == _N_COMMON_THRESHOLDS)
    draws[tail_indices] = np.searchsorted(
        _POISSON_THRESHOLDS, uniform[tail_indices], "right"
    )
    return draws


def row_hashes(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash for each row from its pattern hash and its zero-based index within the pattern."""
    return (
        mix_hash64(hashes.astype(np.uint64) + row_indices.astype(np.uint64)) >> 32
    ).astype(np.uint32)


def pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack every 64 consecutive booleans into one word, least significant bit first."""
    return np.packbits(flags, bitorder="little").view("<u8")


def draw_masks(
    hashes: np.ndarray, key: np.uint32, word_indices: np.ndarray | None = None
) -> np.ndarray:
    """Draw one bootstrap sample as five bitmasks per group of 64 row hashes in ``word_indices`` (default: all groups).

    The first mask marks the sampled rows. The rest are the bit planes of each row's number of additional draws.
    """
    word_indices = np.arange(len(hashes)) if word_indices is None else word_indices

    def compute_threshold_masks(
        thresholds: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        masks = np.empty((len(thresholds), len(indices)), np.uint64)
        for start in range(0, len(indices), _MASKS_IN_CACHE):
            uniform = hashes.take(
                indices[start : start + _MASKS_IN_CACHE], axis=0
            ).ravel()
            uniform *= key
            masks[:, start : start + _MASKS_IN_CACHE] = pack_bitmasks(
                uniform >= thresholds[:, None]
            ).reshape(len(thresholds), -1)
        return masks

    sample_masks = np.zeros((MASKS_PER_SAMPLE, len(word_indices)), np.uint64)
    common_masks = compute_threshold_masks(
        _POISSON_THRESHOLDS[:_N_THRESHOLDS_FOR_ALL_MASKS], word_indices
    )
    sample_masks[0] = common_masks[0]
    # A bit flips each time the count reaches a multiple of that bit's weight.
    for bit_plane, weight in zip(sample_masks[1:], _BIT_WEIGHTS):
        np.bitwise_xor.reduce(common_masks[weight::weight], out=bit_plane)
    tail_indices = np.flatnonzero(common_masks[-1] != 0)
    for threshold_idx in range(_N_THRESHOLDS_FOR_ALL_MASKS, len(_POISSON_THRESHOLDS)):
        (masks,) = compute_threshold_masks(
            _POISSON_THRESHOLDS[threshold_idx : threshold_idx + 1],
            take_unchecked(word_indices, tail_indices),
        )
        if not len(nonzero_indices := np.flatnonzero(masks != 0)):
            break
        tail_indices, masks = take_unchecked(
            tail_indices, nonzero_indices
        ), take_unchecked(masks, nonzero_indices)
        for bit_plane, weight in zip(sample_masks[1:], _BIT_WEIGHTS):
            if threshold_idx % weight == 0:
                bit_plane[tail_indices] ^= masks
    return sample_masks


def count_draws(sample_masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count total draws and distinct rows per column of the ``draw_masks`` output, or of its leading masks."""
    distinct_counts, *bit_counts = np.bitwise_count(sample_masks).astype(np.int16)
    return (
        sum(
            (weight * count for weight, count in zip(_BIT_WEIGHTS, bit_counts)),
            distinct_counts,
        ),
        distinct_counts,
    )


def draw_aggregate_counts(
    hashes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample large patterns in aggregate, returning total draws and distinct rows per pattern and sample."""
    counts = np.empty((len(sizes), len(keys), 2))
    for pattern_idx, (seed, size) in enumerate(zip(hashes.astype(np.uint64), sizes)):
        draw_histogram = np.random.default_rng([seed, keys[0]]).multinomial(
            size, _POISSON_PMF, len(keys)
        )
        counts[pattern_idx, :, 0] = draw_histogram @ np.arange(len(_POISSON_PMF))
        counts[pattern_idx, :, 1] = size - draw_histogram[:, 0]
    return counts


class Bootstrap:
    """Bootstrap sampler for a block of patterns, built from their hashes and row counts and the sample keys."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, keys: np.ndarray):
        hashes = hashes.astype(np.uint64)
        self._keys, self._n_patterns = keys, len(sizes)
        self._large = np.flatnonzero(sizes > MAX_ROWS_SAMPLED_INDIVIDUALLY)
        self._large_draws = draw_aggregate_counts(
            hashes[self._large], sizes[self._large], keys
        )

        # Most patterns have a single row, so store the first row of every pattern, followed by all extra rows.
        self._has_rows = sizes > 0
        self._pattern_of_further, row_indices = ragged_indices(
            np.where(sizes > MAX_ROWS_SAMPLED_INDIVIDUALLY, 0, sizes - self._has_rows)
        )
        extra_row_hashes = row_hashes(hashes[self._pattern_of_further], row_indices + 1)
        self._row_hashes = np.append(
            row_hashes(hashes, np.zeros_like(hashes)), extra_row_hashes
        )

    def draws(self, sample_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the total draw count and distinct row count per pattern for one sample."""
        first_row_draws, extra_row_draws = np.split(
            _uniform_to_poisson(self._row_hashes * self._keys[sample_idx]),
            [self._n_patterns],
        )
        first_row_draws *= self._has_rows
        draw_counts = first_row_draws.astype(float)
        distinct_counts = (first_row_draws > 0).astype(float)
        np.add.at(draw_counts, self._pattern_of_further, extra_row_draws.astype(float))
        np.add.at(
            distinct_counts,
            self._pattern_of_further,
            (extra_row_draws > 0).astype(float),
        )
        draw_counts[self._large], distinct_counts[self._large] = self._large_draws[
            :, sample_idx
        ].T
        return draw_counts, distinct_counts
