"""Build input tables from the directory trees of deliveries, runs and registered models."""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelcast.errors import MissingInputError
from reelcast.frames import create_small_dataframe
from reelcast.sources.scratch import stage
from reelcast.sources.storage import Location, get_arrow_file_system

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_file": pa.bool_(), "modified_at": pa.timestamp("us")}
)
_FILE_SCHEMA = _ENTRY_SCHEMA.append(pa.field("file_bytes", pa.binary()))


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with a listing of its contents. File entries pass through unchanged."""
    file_system, root = get_arrow_file_system(uri)
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for folder in (
            entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
        ):
            selector = pyarrow.fs.FileSelector(
                f"{root}/{folder}".rstrip("/"), recursive=recursive
            )
            entries = [
                {
                    "path": info.path[len(root) + 1 :],
                    "is_file": info.is_file,
                    "modified_at": info.mtime,
                }
                for info in file_system.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _read_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = get_arrow_file_system(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_stream(
            f"{root}/{entry['path']}", compression=None
        ) as stream:
            yield pa.RecordBatch.from_pylist(
                [entry | {"file_bytes": stream.read()}], _FILE_SCHEMA
            )


def read_files(root: Location, pattern: str) -> DataFrame:
    """Read ``modified_at`` and ``file_bytes`` for files whose path relative to ``root`` matches the regex ``pattern``.

    Each named group in ``pattern`` becomes a column. Spark's file sources skip empty and hidden files, which are needed
    here, so the listing runs on the executors: the first two levels are listed and repartitioned one at a time, and
    the rest is listed recursively.
    """
    if not root.is_folder():
        raise MissingInputError(f"{root} is not a folder")
    n_partitions = root.spark.sparkContext.defaultParallelism
    entries_df = create_small_dataframe(
        root.spark,
        [{"path": "", "is_file": False}],
        from_arrow_schema(_ENTRY_SCHEMA, True).toDDL(),
    )
    for recursive in (False, False, True):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, root.uri(), recursive), entries_df.schema
        )
        entries_df = entries_df.repartition(n_partitions, "path")

    path_regex = rf"(?s)\A{pattern}\z"
    group_names = re.findall(r"\(\?<(\w+)>", pattern)
    path_cols = {
        name: regexp_extract("path", path_regex, group_no)
        for group_no, name in enumerate(group_names, 1)
    }
    matched_df = entries_df.where(col("is_file") & col("path").rlike(path_regex))
    files_df = matched_df.mapInArrow(
        partial(_read_contents, root.uri()), from_arrow_schema(_FILE_SCHEMA, True)
    )
    return stage(files_df.withColumns(path_cols))


def read_delivery_folders(root: Location) -> DataFrame:
    """Read the ``dataset_files`` table from ``<root>/<delivery id>/<folder>/<file>``."""
    return read_files(
        root, "(?<delivery>[0-9]{1,18})/(?:(?<folder>.*)/)?(?<name>[^/]+)"
    ).select(
        col("delivery").cast("bigint").alias("delivery_id"),
        "folder",
        col("name").alias("file_name"),
        "modified_at",
        "file_bytes",
    )


def _file_text() -> Column:
    return make_valid_utf8(col("file_bytes").cast("string"))


def read_run_file_folders(root: Location) -> DataFrame:
    """Read the ``run_files`` table from ``<root>/<experiment id>/<run id>/<params, metrics, artifacts or tags>/``."""
    return read_files(
        root, "[0-9]+/(?<run>[^/]+)/(?<file>(?:params|metrics|artifacts|tags)/.+)"
    ).select(
        col("run").alias("run_id"),
        col("file").alias("file_path"),
        _file_text().alias("file_text"),
    )


def _extract_metadata_value(key: str, dtype: str = "string") -> Column:
    """Extract the unquoted value of a ``key: value`` line in a metadata file. Return null if absent or ``null``."""
    value = regexp_extract(_file_text(), f"(?m)^{key}: (?!null$)'?(.*?)'?$", 1)
    return nullif(value, lit("")).try_cast(dtype).alias(key)


def read_run_folders(root: Location, model_name: str) -> DataFrame:
    """Read the ``runs`` table from ``<root>/<experiment id>/<run id>/meta.yaml``, which doesn't store a model name."""
    return read_files(
        root, r"(?<experiment>[0-9]{1,18})/(?<run>[^/]+)/meta\.yaml"
    ).select(
        col("run").alias("run_id"),
        col("experiment").cast("bigint").alias("experiment_id"),
        _extract_metadata_value("run_name"),
        lit(model_name).alias("model_name"),
        _extract_metadata_value("status", "int"),
        _extract_metadata_value("start_time", "bigint"),
        _extract_metadata_value("end_time", "bigint"),
        _extract_metadata_value("lifecycle_stage"),
    )


def _extract_signature_inputs() -> Column:
    """Extract the input names from an ``MLmodel`` file, which stores them as JSON in a quoted, folded YAML value."""
    yaml_value = regexp_extract(_file_text(), r"(?m)^  inputs: '((?:[^']++|'')*+)'", 1)
    inputs_json = replace(regexp_replace(yaml_value, r"\n +", " "), lit("''"), lit("'"))
    return from_json(inputs_json, "array<struct<name: string>>")["name"]


def read_registry_folders(root: Location) -> DataFrame:
    """Read the ``model_versions`` table from ``<root>/models/<model name>/version-<number>/meta.yaml``.

    Each version is joined to its logged model's signature on model ID, or on run ID if it has no model ID.
    """
    join_key = coalesce(
        _extract_metadata_value("model_id"), _extract_metadata_value("run_id")
    ).alias("origin")
    versions_df = read_files(
        root / "models", r"(?<model>[^/]+)/version-(?<version>[0-9]{1,18})/meta\.yaml"
    ).select(
        join_key,
        col("model").alias("model_name"),
        col("version").cast("bigint").alias("version_no"),
        _extract_metadata_value("run_id"),
        _extract_metadata_value("creation_timestamp", "bigint").alias("creation_time"),
        _extract_metadata_value("status"),
    )
    models_df = read_files(root, "[0-9]+/.+/MLmodel").select(
        join_key, _extract_signature_inputs().alias("input_columns")
    )
    signatures_df = models_df.groupBy("origin").agg(
        F.max("input_columns").alias("input_columns")
    )
    return versions_df.join(signatures_df, "origin", "left").drop("origin")
