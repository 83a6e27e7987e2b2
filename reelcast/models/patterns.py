"""Aggregate training rows into pattern counts and compute the sums used to fit both model types.

All features are discrete, so rows with the same features and label can be grouped into one pattern with a count.
This takes a single aggregation, which reduces skew from hot users and movies before the shuffle. Its output scales
with cardinality rather than row count. Patterns stay partitioned, and each pass transfers only partial sums.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, shiftleft, shiftright, xxhash64, zeroifnull

from reelcast.models.encoder import FEATURE_COLUMNS, USER_FEATURES
from reelcast.sources.scratch import stage

PATTERN_KEY = ("part", "engagement", *FEATURE_COLUMNS)

# Secondary sort columns for patterns with the same genres, and their bit widths in the sort key.
_ORDER_BITS = {
    "gender_feature": 6,
    "occupation_feature": 13,
    "age_feature": 8,
    "release_year": 12,
}

MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 100_000_000
PATTERNS_PER_BLOCK = 60_000
MAX_COLLECTED_SUMS = 1 << 23

SUMS_SCHEMA = "key int, size bigint, cells binary, sums binary"

type Summary = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


def similarity_sort_key() -> Column:
    """Build a sort key that clusters patterns, so adjacent ones differ in the features that split the fewest rows.

    Sorting on one integer is much faster than on five columns. Key collisions affect performance, not correctness.
    """
    key = shiftright(xxhash64("genre_flags"), sum(_ORDER_BITS.values()))
    for name, n_bits in _ORDER_BITS.items():
        key = shiftleft(key, n_bits) + zeroifnull(name).cast("bigint").bitwiseAND(
            (1 << n_bits) - 1
        )
    return key


def count_patterns(df: DataFrame, n_rows: int) -> DataFrame:
    """Count rows per distinct pattern as ``n`` and stage the result in evenly sized files for the training passes.

    ``part`` identifies the data splits that a model may hold out. Similar patterns are colocated so that fitting
    and scoring can process them together.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        np.clip(n_cores, n_rows / MAX_ROWS_PER_TASK, n_rows / MIN_ROWS_PER_TASK)
    )
    pattern_counts = df.groupBy(*PATTERN_KEY).agg(count("*").alias("n"))
    return stage(
        pattern_counts.repartitionByRange(
            n_partitions, similarity_sort_key()
        ).sortWithinPartitions(similarity_sort_key())
    )


def genre_matrix(genre_flags: pa.Array, n_genres: int) -> np.ndarray:
    """Convert a batch of genre flag strings to a boolean matrix of shape ``(n_genres, n_rows)``."""
    n_rows = len(genre_flags)
    if not n_rows or not n_genres:
        return np.zeros((n_genres, n_rows), bool)
    fixed_width = genre_flags.cast(pa.binary(n_genres))
    characters = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        n_rows * n_genres,
        fixed_width.offset * n_genres,
    )
    return characters.reshape(n_rows, n_genres).T == ord("1")


def set_features(batch: pa.RecordBatch, n_genres: int) -> np.ndarray:
    """Return a matrix of active binary feature indices, with one column per encoded row and 0 in inactive slots."""
    genre_indices = (
        genre_matrix(batch["genre_flags"], n_genres)
        * np.arange(1, 1 + n_genres, dtype=np.int32)[:, None]
    )
    return np.vstack(
        [
            genre_indices,
            *(batch[name].fill_null(0).to_numpy() for name in USER_FEATURES),
        ]
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int = PATTERNS_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Concatenate or split Arrow batches into blocks of ``size`` rows. The last block may be smaller."""
    buffer = []

    def flush_buffer() -> pa.RecordBatch:
        block = pa.concat_batches(buffer)
        buffer.clear()
        return block

    for batch in batches:
        while len(batch) >= (n_needed := size - sum(map(len, buffer))):
            buffer.append(batch[:n_needed])
            batch = batch[n_needed:]
            yield flush_buffer()
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield flush_buffer()


def pack_sums(sums: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each vector as one sparse row of its non-zero indices and values."""
    nonzero_indices = {key: np.flatnonzero(vector != 0) for key, vector in sums.items()}
    columns = {
        "key": pa.array(sums.keys(), pa.int32()),
        "size": pa.array([vector.size for vector in sums.values()], pa.int64()),
        "cells": pa.array(
            [
                indices.astype(np.uint32).tobytes()
                for indices in nonzero_indices.values()
            ],
            pa.binary(),
        ),
        "sums": pa.array(
            [sums[key][indices].tobytes() for key, indices in nonzero_indices.items()],
            pa.binary(),
        ),
    }
    return pa.record_batch(columns)


def merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum the output of ``compute_partial_sums`` by key, one batch at a time."""
    totals = {}
    for batch in batches:
        for key, size, indices, sums in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if key not in totals:
                totals[key] = np.zeros(size)
            np.add.at(
                totals[key], np.frombuffer(indices, np.uint32), np.frombuffer(sums)
            )
    return totals


def compute_partial_sums(
    patterns: DataFrame, aggregate_block: Summary, block_size: int = PATTERNS_PER_BLOCK
) -> DataFrame:
    """Apply ``aggregate_block`` to each block of patterns and sum the vectors by ``key`` within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block in rebatch(batches, block_size):
            for key, vector in aggregate_block(block):
                totals[key] = totals.get(key, 0.0) + vector
        yield pack_sums(totals)

    return patterns.mapInArrow(sum_partition, SUMS_SCHEMA)


def compute_total_sums(
    patterns: DataFrame,
    aggregate_block: Summary,
    n_sums: int,
    block_size: int = PATTERNS_PER_BLOCK,
) -> dict[int, np.ndarray]:
    """Merge the output of ``compute_partial_sums`` on the driver.

    Each task emits ``n_sums`` values. If the total is too large to collect, it is first reduced on the executors.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack_sums(merge_partial_sums(batches))

    partial_sums = compute_partial_sums(patterns, aggregate_block, block_size)
    max_partitions = max(MAX_COLLECTED_SUMS // n_sums, 1)
    if patterns.rdd.getNumPartitions() > max_partitions:
        partial_sums = partial_sums.repartition(max_partitions).mapInArrow(
            merge_partition, SUMS_SCHEMA
        )
    return merge_partial_sums(partial_sums.toArrow().to_batches())
