"""Helpers for running streaming queries that write to commit tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from reelcast.frames import run_concurrently
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.scratch import workspace
from reelcast.sources.storage import Location


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available data and stop by default, or poll until stopped with ``poll_seconds``."""

    files_per_batch: int | None = None
    poll_seconds: float | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: Location,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch`` with each micro-batch and its id, and block until the query terminates.

    Staged data is released after each batch, so the stream can run indefinitely.
    """

    def handle_in_workspace(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(handle_in_workspace)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def checkpoint_location(table: CommitTable) -> Location:
    """Return a checkpoint path inside the stream's main table, so both are retained, moved or dropped together."""
    return table.folder / "_checkpoint"


def upsert_aggregates(
    aggregates: DataFrame,
    key_cols: Sequence[str],
    table_dir: Location,
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation after every micro-batch, and return the resulting table."""
    table = CommitTable(table_dir, aggregates.schema, key_cols)
    run_stream(
        aggregates, table.commit, checkpoint_location(table), pace, output_mode="update"
    )
    return table.read()


def commit_batch_to_tables(
    batch_id: int, commits: Mapping[CommitTable, DataFrame], first_alone: bool = False
) -> None:
    """Commit a micro-batch to multiple tables. On replay, tables that already committed it are skipped.

    With ``first_alone``, the first commit finishes before the others start, so it can populate a shared cache.
    """
    spark = next(iter(commits.values())).sparkSession
    writes = [partial(table.commit, df, batch_id) for table, df in commits.items()]
    if first_alone and len(writes) > 1:
        first_write, *writes = writes
        first_write()
    run_concurrently(spark, *writes)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. Rows with the same key must be identical.

    Spark's streaming deduplication shuffles every duplicate, so each Arrow batch is first deduplicated map-side.
    This prevents a heavily duplicated row from skewing the load onto a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )
