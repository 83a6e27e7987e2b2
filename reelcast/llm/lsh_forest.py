"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is represented by the signatures sorted from a tree-specific offset, so consecutive rows with a common
prefix form a subtree. All trees share one range-partitioned sort, which spreads even a huge subtree over many tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, substring

from reelcast.llm.batches import make_batched_udf, unpack_binary
from reelcast.sources.scratch import stage

_SCAN_RESULT_SCHEMA = (
    "left bigint, right bigint, crowded bigint, doc_id bigint, seam int, label binary"
)
_SCAN_RESULT_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["left", "right", "crowded", "doc_id"], pa.int64())
    | {"seam": pa.int32(), "label": pa.binary()}
)


@dataclass(frozen=True)
class LSHForestParams:
    """Parameters for ``n_trees`` trees, each sorted by ``max_depth`` hashes at offsets ``min_depth`` apart.

    A row's region is its shallowest subtree of depth at least ``min_depth`` with at most ``region_size`` rows. With
    the defaults, two sets of similarity 0.8 share no ``min_depth`` prefix with a probability of about 3e-6.

    A row is *crowded* if its subtree at ``min_depth`` has more than ``region_size`` rows. The forest emits only some
    of the candidate pairs for such a row, and both rows of any omitted pair are crowded.
    """

    n_trees: int = 32
    min_depth: int = 5
    max_depth: int = 15
    region_size: int = 8

    def __post_init__(self):
        if not (
            1 <= self.n_trees <= 256
            and 1 <= self.min_depth <= self.max_depth <= self.n_hashes
        ):
            raise ValueError(
                "a forest needs 1 to 256 trees, and depths from 1 to n_trees * min_depth"
            )
        if self.region_size < 2:
            raise ValueError("region_size must be at least 2")

    @property
    def n_hashes(self) -> int:
        return self.n_trees * self.min_depth

    def min_agreement(self, similarity: float) -> float:
        """Return the expected number of matching hashes at ``similarity``, minus five standard deviations."""
        return self.n_hashes * similarity - 5 * math.sqrt(
            self.n_hashes * similarity * (1 - similarity)
        )

    def _depths(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the common prefix lengths of adjacent sorted ``rows``, and the depth of each row's region."""
        labels = rows["label"].combine_chunks().cast(pa.binary(self.max_depth + 1))
        labels = np.frombuffer(
            labels.buffers()[1], np.uint8, len(rows) * labels.type.byte_width
        ).reshape(len(rows), -1)
        differs = labels[1:] != labels[:-1]
        # A label's first byte is its tree id, so rows from different trees have a common prefix length of -1.
        prefix_lens = (
            np.where(
                differs.any(axis=1), differs.argmax(axis=1), labels.shape[1]
            ).astype(np.int16)
            - 1
        )
        padded = np.pad(prefix_lens, self.region_size, constant_values=-1)
        overflow_depths = sliding_window_view(padded, self.region_size).T.min(axis=0)
        depths = np.maximum(
            sliding_window_view(overflow_depths, self.region_size + 1).T.max(axis=0)
            + 1,
            self.min_depth,
        )
        return prefix_lens, depths

    def crowded(self, rows: pa.Table) -> pa.Table:
        """Return the ids of sorted ``rows`` that share a ``min_depth`` prefix with at least ``region_size`` others."""
        _, depths = self._depths(rows)
        return pa.table(
            {"crowded": np.unique(rows["doc_id"].to_numpy()[depths > self.min_depth])}
        )

    def neighbours(self, rows: pa.Table) -> pa.Table:
        """Pair sorted ``rows`` that are in the same region, or are adjacent and share a ``min_depth`` prefix."""
        prefix_lens, depths = self._depths(rows)
        ids = rows["doc_id"].to_numpy()
        left, right, common_lens = [], [], prefix_lens
        for distance in range(1, self.region_size):
            left_idx = np.flatnonzero(
                common_lens
                >= (self.min_depth if distance == 1 else depths[: len(common_lens)])
            )
            left.append(ids[left_idx])
            right.append(ids[left_idx + distance])
            common_lens = np.minimum(common_lens[:-1], prefix_lens[distance:])
        left = np.concatenate(left)
        right = np.concatenate(right)
        return pa.table(
            {"left": np.minimum(left, right), "right": np.maximum(left, right)}
        )


def _to_scan_result_batches(table: pa.Table) -> list[pa.RecordBatch]:
    return pa.concat_tables(
        [_SCAN_RESULT_ARROW_SCHEMA.empty_table(), table], promote_options="permissive"
    ).to_batches()


def _scan_partition(
    forest: LSHForestParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's candidate pairs, crowded ids, and boundary rows tagged with a boundary id (``seam``).

    A region can span several small partitions, so the leading rows go to up to ``region_size`` preceding boundaries.
    """
    head = tail = None
    for batch in batches:
        rows = pa.Table.from_batches([*(tail.to_batches() if tail else []), batch])
        yield from _to_scan_result_batches(
            forest.neighbours(rows)
        ) + _to_scan_result_batches(forest.crowded(rows))
        if not head or len(head) <= forest.region_size:
            head = rows[: forest.region_size + 1]
        tail = rows[-forest.region_size - 1 :]
    if head:
        partition_id = TaskContext.get().partitionId()
        for boundary in range(
            max(partition_id - forest.region_size, 0) + 1, partition_id + 2
        ):
            rows = head if boundary <= partition_id else tail
            yield from _to_scan_result_batches(
                rows.append_column("seam", pa.array([boundary] * len(rows), pa.int32()))
            )


def _count_signature_matches(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    return pa.array(
        (unpack_binary(ours, np.uint8) == unpack_binary(theirs, np.uint8))
        .reshape(len(ours), -1)
        .sum(axis=1)
    )


def find_candidate_pairs(
    signatures: DataFrame,
    similarity: float,
    forest: LSHForestParams,
    pair_crowded: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the neighbour pairs (``left``, ``right``) from any tree with enough matching hashes for ``similarity``.

    ``signatures`` has ``doc_id`` and ``signature`` columns, and is read several times. If any rows are crowded in any
    tree, ``pair_crowded`` is called with their ``doc_id`` values, and the pairs it returns are appended unfiltered.
    """
    doubled_signature = concat("signature", "signature")
    labels = (
        concat(
            lit(bytes([tree])),
            substring(col("twice"), tree * forest.min_depth + 1, forest.max_depth),
        )
        for tree in range(forest.n_trees)
    )
    rows = signatures.withColumn("twice", doubled_signature).select(
        explode(array(*labels)).alias("label"), "doc_id"
    )
    scan_results = stage(
        rows.orderBy("label", "doc_id").mapInArrow(
            partial(_scan_partition, forest), _SCAN_RESULT_SCHEMA
        )
    )

    def scan_boundary(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("doc_id", "ascending")])[
            : 2 * (forest.region_size + 1)
        ]
        batches = _to_scan_result_batches(
            forest.neighbours(rows)
        ) + _to_scan_result_batches(forest.crowded(rows))
        return pa.Table.from_batches(batches, _SCAN_RESULT_ARROW_SCHEMA)

    by_boundary = scan_results.filter(col("seam").isNotNull()).groupBy("seam")
    scan_results = scan_results.union(
        by_boundary.applyInArrow(scan_boundary, _SCAN_RESULT_SCHEMA)
    )
    pairs = (
        scan_results.filter(col("left").isNotNull()).select("left", "right").distinct()
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            signatures.select(
                col("doc_id").alias(side), col("signature").alias(f"of_{side}")
            ),
            side,
        )
    n_matches = make_batched_udf(lambda: _count_signature_matches, "bigint")(
        "of_left", "of_right"
    )
    pairs = pairs.filter(n_matches >= forest.min_agreement(similarity)).select(
        "left", "right"
    )
    if pair_crowded is None:
        return pairs
    crowded_ids = stage(
        scan_results.select(col("crowded").alias("doc_id")).dropna().distinct()
    )
    return pairs if crowded_ids.isEmpty() else pairs.union(pair_crowded(crowded_ids))
