"""Score documents with a distributed n-gram model trained on the corpus itself, with no vocabulary size limit.

The model is never pruned or collected on one node. Documents are grouped into blocks. Each block's distinct n-grams
and their training counts are hash-partitioned into shards; each shard sums the counts and returns the totals for the
n-grams each block requested. The block then builds only the part of the automaton reachable from its texts.
This limits skew: even a word that makes up a third of the corpus is shuffled only once per block.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from reelcast.functions.columns import total
from reelcast.llm.backoff_automaton import END, BackoffAutomaton, NGrams, Smoothing
from reelcast.llm.batches import (
    pack_binary,
    find_run_starts,
    slice_by_bytes,
    unpack_binary,
)
from reelcast.llm.words import Words, hash_ngrams, assign_shards
from reelcast.sources.scratch import stage, workspace

BLOCK_BYTES = 1 << 22
TOKENS_PER_SHARD = 1 << 21

_LARGE_COUNT = 255
_BLOCK_SCHEMA = "doc_ids array<bigint>, is_training binary, n_tokens bigint, vocabulary binary, tokens binary"
_REQUEST_SCHEMA = (
    "shard int, block bigint, keys binary, counts binary, large_counts binary"
)
_RESPONSE_SCHEMA = "block bigint, shard int, counts binary, large_counts binary, n_sightings bigint, n_distinct bigint"
_SCORE_SCHEMA = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


def _build_token_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its texts encoded as indices into a block-local vocabulary.

    The end-of-text token has hash 0, so its index is always ``END``.
    """
    block_starts = np.zeros(1, np.int64)
    for batch in batches:
        for docs in map(batch.__getitem__, slice_by_bytes(batch["text"], block_bytes)):
            words = Words.of(docs["text"], fold_case=True).padded(1)
            vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                    "is_training": pack_binary(
                        docs["is_training"].to_numpy(zero_copy_only=False), block_starts
                    ),
                    "n_tokens": [len(tokens)],
                    "vocabulary": pack_binary(vocabulary, block_starts),
                    "tokens": pack_binary(tokens.astype(np.int32), block_starts),
                }
            )


class _Block:
    """A deserialised token block."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.tokens = unpack_binary(row["tokens"], np.int32)
        self.is_training = unpack_binary(row["is_training"], bool)
        self.lengths = np.diff(np.flatnonzero(self.tokens == END), prepend=-1)
        self._hashes = unpack_binary(row["vocabulary"], np.uint64)[self.tokens]

    def keys(self, length: int) -> np.ndarray:
        """Return the hash (low bit cleared) of the n-gram ending at each token, or 0 if it crosses a text boundary."""
        hashes = np.pad(self._hashes, (length - 1, 0))
        keys = hash_ngrams(hashes, length) >> 1 << 1
        for offset in range(1, length - 1):
            keys[hashes[offset : offset + len(keys)] == 0] = 0
        return keys


def _pack_counts(counts: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each. The rare large counts get a sentinel and are stored in ``large_counts``."""
    is_large = counts >= _LARGE_COUNT
    return {
        "counts": pack_binary(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), starts
        ),
        "large_counts": pack_binary(
            counts[is_large].astype(np.int64),
            np.searchsorted(np.flatnonzero(is_large), starts),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_binary(rows["counts"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT] = unpack_binary(rows["large_counts"], np.int64)
    return counts


def _build_count_requests(
    length: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct keys in ascending order with their local training counts, one row per shard."""
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = _Block(batch.slice(row_index, 1))
            keys = block.keys(length)
            flagged_keys = np.sort(
                keys | (np.repeat(block.is_training, block.lengths) & (keys != 0))
            )
            run_starts = find_run_starts(flagged_keys >> 1)
            keys = flagged_keys[run_starts] >> 1 << 1
            counts = np.add.reduceat(flagged_keys & 1, run_starts)
            shards = assign_shards(keys, n_shards)
            shard_starts = find_run_starts(shards)
            yield pa.record_batch(
                {
                    "shard": shards[shard_starts],
                    "block": np.full(len(shard_starts), block_id),
                    "keys": pack_binary(keys, shard_starts),
                    **_pack_counts(counts, shard_starts),
                }
            )


def _count_corpus_ngrams(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide training counts of each block's n-grams in key order, one row per block and shard.

    Summed over all rows, ``n_sightings`` and ``n_distinct`` give the total and distinct training n-gram counts.
    """

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        _, ngram_ids = np.unique(
            unpack_binary(requests["keys"], np.uint64), return_inverse=True
        )
        totals = np.bincount(ngram_ids, _unpack_counts(requests)).astype(np.int64)
        sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
        is_first = (np.arange(len(requests)) == 0).astype(np.int64)
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                **_pack_counts(totals[ngram_ids], np.cumsum(sizes) - sizes),
                "n_sightings": is_first * int(totals.sum()),
                "n_distinct": is_first * int(np.count_nonzero(totals)),
            }
        )

    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, length, n_shards), _REQUEST_SCHEMA
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
        .withColumn("length", lit(length))
    )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train an n-gram model on the rows of ``docs`` where ``is_training`` is true, and score every row.

    Each ``text`` is tokenized into words, with A to Z lowercased, followed by an end-of-text token. The result has
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (the training
    corpus size), and the text's log10 probability under the model (``score``) and under an add-one smoothed unigram
    model (``unigram_score``). To score one corpus against another, pass their union. N-grams are identified by
    63-bit hashes.

    Null text is treated as empty (only the end-of-text token), and a null ``is_training`` as false. Text is never
    truncated. Every row is counted and returned, including duplicates and rows with a null id. If there are no
    training rows, all scores are 0. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("is_training"),
        "text",
    )
    with workspace(docs.sparkSession) as persist_result:
        tokenized = texts.mapInArrow(
            partial(_build_token_blocks, block_bytes), _BLOCK_SCHEMA
        )
        blocks = stage(tokenized.withColumn("block", monotonically_increasing_id()))
        (n_tokens,) = blocks.agg(total("n_tokens")).first()
        n_shards = max(math.ceil(n_tokens / tokens_per_shard), 1)
        ngram_lengths = range(1, smoothing.order + 1)
        responses_by_length = [
            stage(_count_corpus_ngrams(blocks, length, n_shards))
            for length in ngram_lengths
        ]
        train_tokens, vocab_size = (
            responses_by_length[0]
            .agg(total("n_sightings"), total("n_distinct"))
            .first()
        )

        def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            block = _Block(row)

            def load_ngrams(length: int) -> NGrams:
                counts = block_responses.filter(
                    pc.equal(block_responses["length"], length)
                ).sort_by("shard")
                return NGrams(
                    np.unique(block.keys(length), return_inverse=True)[1],
                    _unpack_counts(counts),
                )

            unigrams = load_ngrams(1)
            counts = np.zeros_like(unigrams.counts, shape=block.tokens.max() + 1)
            counts[block.tokens] = unigrams.counts[unigrams.ending_at]
            levels = [
                NGrams(block.tokens.astype(np.int64), counts),
                *map(load_ngrams, ngram_lengths[1:]),
            ]
            automaton = BackoffAutomaton(
                block.tokens, levels, train_tokens + vocab_size + 1, smoothing
            )
            sum_per_doc = partial(
                np.add.reduceat, indices=np.cumsum(block.lengths) - block.lengths
            )
            return pa.table(
                {
                    "doc_id": pc.list_flatten(row["doc_ids"]),
                    "is_training": block.is_training,
                    "n_tokens": block.lengths,
                    "n_known": sum_per_doc(counts[block.tokens] > 0, dtype=np.int64),
                    "unigram_score": sum_per_doc(automaton.root_weights[block.tokens]),
                    "score": sum_per_doc(automaton.walk(block.tokens)),
                }
            )

        responses = reduce(DataFrame.union, responses_by_length).drop(
            "n_sightings", "n_distinct"
        )
        scores = (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )
        return persist_result(
            scores.withColumn("train_tokens", lit(train_tokens).cast("bigint"))
        )
