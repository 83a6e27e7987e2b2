"""Shared vector search utilities. Each task indexes a block of vectors and searches it with a block of queries."""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcast.functions.columns import total
from reelcast.operators.ranking import top_n_per_key

COMPONENTS_PER_BLOCK = 1 << 20
_MIN_COMPONENTS_PER_ROW = 64
_MIN_QUERIES_PER_TASK = 32


class BlockIndex(Protocol):
    def search(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, list]:
        """Return the indices and scores of the top ``k`` rows in the ``allowed`` mask. Ties go to the lower index."""


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) from rows with a non-null id and only finite components."""
    vectors = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    return vectors.where(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )


def pad_or_truncate(query: np.ndarray, n_components: int) -> np.ndarray:
    """Truncate or zero-pad ``query`` to length ``n_components``."""
    return np.pad(query[:n_components], (0, max(n_components - len(query), 0)))


def _extract_ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("vec_id")
    lengths = pc.list_value_length(block["embedding"]).to_numpy()
    matrix = np.zeros((len(block), max(lengths.max(), 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        block["embedding"]
    ).to_numpy()
    return block["vec_id"].to_numpy(), matrix


def _count_rows_and_blocks(
    vectors: DataFrame, components_per_block: int
) -> tuple[int, int]:
    row_size = greatest(size("embedding"), lit(_MIN_COMPONENTS_PER_ROW))
    n_rows, n_components = vectors.agg(count("*"), total(row_size)).first()
    return n_rows, max(math.ceil(n_components / components_per_block), 1)


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray], BlockIndex],
    score_type: str,
    components_per_block: int,
) -> DataFrame:
    """Return the top ``k`` vectors by score for each query, excluding self-matches.

    The output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both sides are hash-partitioned into blocks by id, so duplicate embeddings do not cause skew. A task holds one
    block from each side at a time and emits up to ``k`` rows per query. Nothing is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    _, n_row_blocks = _count_rows_and_blocks(vectors, components_per_block)
    n_queries, n_query_blocks = _count_rows_and_blocks(queries, components_per_block)
    cores_per_row_block = spark.sparkContext.defaultParallelism // n_row_blocks
    n_query_blocks = max(
        n_query_blocks, min(cores_per_row_block, n_queries // _MIN_QUERIES_PER_TASK)
    )
    n_partitions = min(
        4 * n_row_blocks * n_query_blocks,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = StructType.fromDDL(f"query_id bigint, vec_id bigint, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def partition_and_replicate(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        deduplicated = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        return deduplicated.select(
            "*",
            pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int").alias(block_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        ).repartition(n_partitions, "row_block", "query_block")

    def search_block(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = {name: [] for name in arrow_schema.names}
        if len(row_block) and len(query_block):
            ids, matrix = _extract_ids_and_matrix(row_block)
            index = build_index(matrix)
            for query_id, query in zip(*_extract_ids_and_matrix(query_block)):
                row_idx, scores = index.search(query, ids != query_id, k)
                results["query_id"] += [int(query_id)] * len(row_idx)
                results["vec_id"] += ids[row_idx].tolist()
                results["score"] += scores
        return pa.table(results, arrow_schema)

    row_blocks = partition_and_replicate(
        vectors, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    query_blocks = partition_and_replicate(
        queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    block_pairs = row_blocks.groupBy("row_block", "query_block").cogroup(
        query_blocks.groupBy("row_block", "query_block")
    )
    top_k = top_n_per_key(
        block_pairs.applyInArrow(search_block, schema),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
