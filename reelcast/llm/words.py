"""Whitespace tokenization, as Spark expressions and as 64-bit word hashes computed on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    trim,
    zeroifnull,
)

from reelcast.arrays import ragged_indices, mix_hash64
from reelcast.llm.batches import as_bytes, slice_by_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words. Null yields 0."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null yields an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into ``n_shards`` equal-width shards. Sorted hashes yield sorted shard ids."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    content = np.frombuffer(text, np.uint8)
    is_space = np.ones(len(content) + 2, bool)
    is_space[1:-1] = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


class Words(NamedTuple):
    """Flattened word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> "Words":
        """Hash every word of one or more texts. ``fold_case`` lowercases ASCII letters only."""
        parts = (
            cls._of_slice(as_bytes(texts[row_slice]), fold_case)
            for row_slice in slice_by_bytes(texts)
        )
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def _of_slice(cls, texts: list[bytes], fold_case: bool) -> "Words":
        buffer = b" ".join(texts) + b" " * 8
        buffer = buffer.lower() if fold_case else buffer
        starts, ends = word_bounds(buffer)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

        n_chunks = (ends - starts + 7) >> 3
        word_idx, chunk_idx = ragged_indices(n_chunks)
        chunk_starts = starts[word_idx] + 8 * chunk_idx
        remaining_bytes = (ends[word_idx] - chunk_starts).astype(np.uint64)
        chunks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)[chunk_starts]
        chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        prefix_sums = np.cumsum(
            mix_hash64(chunks + remaining_bytes * _GOLDEN_RATIO_64)
        )[np.cumsum(n_chunks) - 1]
        return cls(np.diff(prefix_sums, prepend=np.uint64(0)), counts)

    @property
    def firsts(self) -> np.ndarray:
        """Start offset of each text in ``hashes``."""
        return np.cumsum(self.counts) - self.counts

    def padded(self, pad_length: int) -> "Words":
        """Return a copy with ``pad_length`` zero hashes appended to each text."""
        pad_positions = np.repeat(np.cumsum(self.counts), pad_length)
        return Words(np.insert(self.hashes, pad_positions, 0), self.counts + pad_length)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram of ``ngram_size`` words, indexed by start position."""
    combined = np.ones(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + len(combined)]
    return mix_hash64(combined)
