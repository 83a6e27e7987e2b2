"""Streaming ingestion of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from reelcast.frames import cached
from reelcast.operators.deliveries import (
    count_lines,
    build_typed_tables,
    get_table_lines,
)
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.sinks import output_folder
from reelcast.sources.tables import stream_table
from reelcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_location,
    commit_batch_to_tables,
    run_stream,
)

DAILY_LINES_SCHEMA = "file_date date, file_name string, n_files bigint, good_lines bigint, bad_lines bigint"


def _accumulate_totals(totals: CommitTable, counts: DataFrame) -> DataFrame:
    """Return the updated running totals for the keys in ``counts``."""
    sums = (F.sum(name).alias(name) for name in counts.drop(*totals.key).columns)
    return (
        counts.unionByName(totals.read().join(counts, totals.key, "semi"))
        .groupBy(totals.key)
        .agg(*sums)
    )


def stream_load_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Ingest rating, movie and user files as they arrive, without waiting for the delivery to complete.

    Appends to ``ratings``, ``movies``, ``users`` and ``quarantine``, upserts daily file and line counts into
    ``daily_lines``, and returns that table.
    """
    output = output_folder(spark, output_dir)
    totals = CommitTable(
        output / "daily_lines", DAILY_LINES_SCHEMA, key=["file_date", "file_name"]
    )

    def load_batch(files: DataFrame, batch_id: int) -> None:
        with cached(get_table_lines(files)) as lines:
            appends = {
                CommitTable(output / name, df.schema): df
                for name, df in build_typed_tables(lines).items()
            }
            counts = count_lines(
                lines.withColumn("file_date", to_date("modified_at")), totals.key
            )
            commit_batch_to_tables(
                batch_id, appends | {totals: _accumulate_totals(totals, counts)}
            )

    run_stream(
        stream_table(spark, data_dir, "dataset_files", pace.files_per_batch),
        load_batch,
        checkpoint_location(totals),
        pace,
    )
    return totals.read()
