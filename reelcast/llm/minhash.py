"""Word shingle sets, MinHash signatures and exact set intersection sizes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from reelcast.arrays import mix_hash64
from reelcast.llm.batches import (
    make_batched_udf,
    pack_binary,
    find_run_starts,
    struct_array,
)
from reelcast.llm.words import Words, hash_ngrams

_CELLS_PER_PRODUCT = 1 << 22


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the number of hashes per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle, or none if it
    has no words.
    """
    words = Words.of(texts, fold_case=True)
    padded = words.padded(shingle_words - 1)
    hashes = hash_ngrams(padded.hashes, shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(padded.firsts.tolist(), counts.tolist())
    )
    shingle_sets = [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]
    return np.concatenate(shingle_sets), np.array(list(map(len, shingle_sets)))


def sketch(text: Column | str, shingle_words: int, n_hashes: int) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit shingle set ``digest`` and a ``signature`` (one byte per MinHash)."""
    factors = (
        mix_hash64(np.arange(1, n_hashes + 2, dtype=np.uint64)) >> 32 | 1
    ).astype(np.uint32)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = build_shingle_sets(texts, shingle_words)
        has_words = sizes > 0
        offsets = (np.cumsum(sizes) - sizes)[has_words]
        digests, minhashes = np.zeros((len(sizes), 2), np.uint64), np.zeros(
            (len(sizes), n_hashes), np.uint32
        )
        digests[has_words] = np.stack(
            [
                np.add.reduceat(part, offsets)
                for part in (shingles, mix_hash64(shingles))
            ],
            1,
        )
        hashes32 = shingles.astype(np.uint32) | 1
        minhashes[has_words] = np.stack(
            [np.minimum.reduceat(hashes32 * factor, offsets) for factor in factors[1:]],
            1,
        )
        signatures = (minhashes * factors[0] >> 24).astype(np.uint8)
        digests, signatures = (
            pack_binary(rows, np.arange(0, rows.size, rows.shape[1]))
            for rows in (digests, signatures)
        )
        return struct_array(n_shingles=sizes, digest=digests, signature=signatures)

    return make_batched_udf(
        lambda: sketch_batch, "n_shingles bigint, digest binary, signature binary"
    )(text)


def intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set indexed by ``probes`` shares with every set, using binary matrix products."""
    order = shingles.argsort()
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    # A shingle that occurs in only one set contributes to no intersection, so it needs no matrix column.
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(probes), len(sizes)), np.int64)
    chunk_width = max(_CELLS_PER_PRODUCT // len(sizes), 1)
    for start in range(0, len(doc_freqs), chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, len(doc_freqs) - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int64)
    overlaps[np.arange(len(probes)), probes] = sizes[probes]
    return overlaps
