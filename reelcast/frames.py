"""Helpers for creating, repartitioning and caching DataFrames, and for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow_table(records: Iterable[Mapping], schema: str) -> pa.Table:
    """Convert records to an Arrow table using a Spark DDL schema. Extra keys are ignored; missing keys become null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few records, such as one per fitted model."""
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an under-partitioned DataFrame across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, partition_key)
    )


@contextmanager
def cached(rows: DataFrame, lazily: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is materialized eagerly so that concurrent jobs in the block don't each compute it.
    Set ``lazily`` to skip that pass when the block's first job runs alone.
    """
    try:
        rows.persist()
        if not lazily:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's workspace, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
