"""Tests for bounding per-task memory when aggregating one level of a large forest."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
from reelcast.models.patterns import compute_total_sums


def test_compute_total_sums_respects_block_size(spark):
    counts_by_block_size = compute_total_sums(
        spark.range(25_000, numPartitions=1),
        lambda block: [(len(block), np.ones(1))],
        1,
        4000,
    )
    assert counts_by_block_size == {4000: [6], 1000: [1]}
