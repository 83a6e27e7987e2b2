"""Sinks for job outputs: Parquet tables and text files."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelcast.errors import UnmanagedOutputError
from reelcast.frames import run_concurrently
from reelcast.sources.scratch import shared_folder
from reelcast.sources.storage import Location

log = logging.getLogger(__name__)


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output folder: ``output_dir`` if set, otherwise a new folder in the shared checkpoint folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    folder = shared_folder(spark) / "outputs" / uuid.uuid4().hex
    log.info("no output folder was given; writing to %s", folder)
    return folder


def _mark_as_output(table: Location) -> str:
    """Mark ``table`` as a managed output that reruns may overwrite. Raise an error if it exists but is unmanaged."""
    marker = table.parent / f".{table.name}.reelcast"
    if not marker.exists():
        if table.exists():
            raise UnmanagedOutputError(
                f"{table} exists and isn't an earlier output; choose another output folder"
            )
        marker.create()
    return table.path


def save_table(rows: DataFrame, table: Location) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    rows.write.parquet(_mark_as_output(table), mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(table.path)


def save_tables(folder: Location, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables concurrently, each to a subfolder named after the table."""
    writes = (partial(save_table, df, folder / name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(folder.spark, *writes)))


def save_lines(lines_df: DataFrame, folder: Location) -> None:
    """Write a single column as text, overwriting any previous output. File names and lines preserve row order."""
    lines_df.write.mode("overwrite").text(_mark_as_output(folder))


def resolve_publish_target(output: Location, target: str | None) -> Location | None:
    """Resolve ``target`` against ``output`` unless it is absolute. Return ``None`` if no target is set."""
    if not target:
        return None
    return (
        Location(output.spark, target)
        if target.startswith("/") or ":/" in target
        else output / target
    )
