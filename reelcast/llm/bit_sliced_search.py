"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Slice b of an attribute is a bitmap of the rows whose value has bit b set. Query scores are also accumulated as bit
slices, 64 rows per machine word, and the top-k rows are selected without materialising the other rows' scores.
"""

import numpy as np
from pyspark.sql import DataFrame

from reelcast.llm.vectors import (
    COMPONENTS_PER_BLOCK,
    pad_or_truncate,
    search_in_blocks,
    filter_valid_vectors,
)


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``bits`` into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the bitmaps at one bit position with carry-save addition, returning the sum bitmap and the carries."""
    carries = [addends[:0]]
    while len(addends) > 2:
        n_triples = len(addends) // 3
        a, b, c = addends[: 3 * n_triples].reshape(3, n_triples, -1)
        partial_sum = a ^ b
        carries.append((a & b) | (partial_sum & c))
        addends = np.concatenate([partial_sum ^ c, addends[3 * n_triples :]])
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), np.concatenate(carries)


class BitSlicedIndex:
    """Bit-sliced index over the rows of a matrix, with each component x quantised to floor(scale * x)."""

    def __init__(self, matrix: np.ndarray, scale: float):
        self._scale = scale
        values = self._quantise(matrix)
        self._lowest = values.min(axis=0)
        deltas = np.ascontiguousarray((values - self._lowest).T)
        self._n_bits = max(int(deltas.max()).bit_length(), 1)
        slices = np.stack(
            [_pack_bitmaps((deltas >> bit) & 1) for bit in range(self._n_bits)]
        )
        # Negative weights use the inverted slices, which encode the maximum representable value minus the delta.
        self._slices = np.concatenate([slices, ~slices], axis=1)

    def _quantise(self, values: np.ndarray) -> np.ndarray:
        scaled = np.floor(values * self._scale)
        if np.abs(scaled).max() >= 2**62:
            raise OverflowError(
                "a quantised component needs more than 62 bits; lower the scale"
            )
        return scaled.astype(np.int64)

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's score minus ``_offset`` by shift-and-add, as bit slices, least significant first."""
        shifts, attributes = np.nonzero((np.abs(weights) >> np.arange(62)[:, None]) & 1)
        attributes = attributes + len(weights) * (weights[attributes] < 0)
        score_slices, carries = [], self._slices[0, :0]
        while len(carries) or len(score_slices) < shifts.max(initial=0) + self._n_bits:
            bit_position = len(score_slices)
            terms = slice(
                *np.searchsorted(
                    shifts, [bit_position - self._n_bits + 1, bit_position + 1]
                )
            )
            addends = self._slices[bit_position - shifts[terms], attributes[terms]]
            bitmap, carries = _add_bitmaps(np.concatenate([addends, carries]))
            score_slices.append(bitmap)
        return np.stack(score_slices)

    def _offset(self, weights: np.ndarray) -> int:
        max_delta = (1 << self._n_bits) - 1
        pairs = zip(weights.tolist(), self._lowest.tolist())
        return sum(
            weight * (minimum + max_delta if weight < 0 else minimum)
            for weight, minimum in pairs
        )

    def search(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, list[int]]:
        weights = self._quantise(pad_or_truncate(query, len(self._lowest)))
        score_slices = self._weighted_sum(weights)
        candidates = _pack_bitmaps(allowed)
        selected = np.zeros_like(candidates)
        for bitmap in score_slices[::-1]:
            tentative = selected | (candidates & bitmap)
            if np.bitwise_count(tentative).sum() > k:
                candidates &= bitmap
            else:
                selected = tentative
                candidates = candidates & ~bitmap
        # The remaining candidates match in every slice, so their scores are equal. Break ties by lowest row index.
        rows = np.concatenate(
            [_bitmap_to_indices(selected), _bitmap_to_indices(candidates)]
        )[:k]
        bits = (score_slices[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & 1
        packed_scores = np.packbits(bits.T.astype(bool), axis=1, bitorder="little")
        offset = self._offset(weights)
        return rows, [
            int.from_bytes(packed.tobytes(), "little") + offset
            for packed in packed_scores
        ]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``k`` rows by integer inner product for each query, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``; each component x is quantised to floor(``scale`` * x). The result
    has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with ties broken by the smaller id. A query returns
    fewer than ``k`` rows only if fewer are available. Empty input returns no rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored. A component
    or score that overflows 64 bits raises an error, as in Spark's own arithmetic.
    """
    return search_in_blocks(
        filter_valid_vectors(vectors),
        filter_valid_vectors(queries),
        k,
        lambda matrix: BitSlicedIndex(matrix, scale),
        "bigint",
        components_per_block,
    )
