"""Stage intermediate tables in the cluster's shared checkpoint folder.

A staged table truncates lineage and survives executor loss. It also has accurate size statistics, which Spark
uses to decide whether to broadcast it.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelcast.errors import ReelcastError
from reelcast.sources.storage import Location

_lock = threading.RLock()
_staging_folders: dict[tuple[str, str], str] = {}
_active_workspace: ContextVar[str | None] = ContextVar("open_workspace", default=None)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ReelcastError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelcast-"))
            folder = sc.getCheckpointDir()
    return Location(spark, folder)


def _staging_folder(spark: SparkSession) -> str:
    if folder := _active_workspace.get():
        return folder
    checkpoint_folder = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder.path)
    with _lock:
        if cache_key not in _staging_folders:
            _staging_folders[cache_key] = checkpoint_folder.make_temporary_folder().path
        return _staging_folders[cache_key]


def _stage_to_folder(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table scoped to the active workspace, or else to the application."""
    return _stage_to_folder(_staging_folder(rows.sparkSession), rows)


def stage_with_summary(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and also return small aggregates, which are observed during the write to avoid an extra scan."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return staged_df, observation.get


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a context that deletes its staged tables on exit and cleans up shuffle files after each action.

    Yields a function that stages a table in the enclosing scope, so that it remains available after exit.
    """
    parent_folder = _staging_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with Location(spark, parent_folder).folder_for_block() as folder:
        token = _active_workspace.set(folder.path)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield partial(_stage_to_folder, parent_folder)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
            _active_workspace.reset(token)


def in_workspace[Job: Callable](job: Job) -> Job:
    """Decorate a job to run in its own workspace. Its result must be small or read back from its outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with workspace(spark):
            return job(spark, *args, **kwargs)

    return wrapper
