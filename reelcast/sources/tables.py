"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.config import MODEL_NAME
from reelcast.errors import MissingInputError
from reelcast.frames import create_small_dataframe
from reelcast.sources import folders
from reelcast.sources.dataset_folder import read_delimited_table
from reelcast.sources.schemas import TABLE_SCHEMAS
from reelcast.sources.storage import Location, escape_glob

MAX_BATCH_BYTES = 64 << 30

# Maps each supported table path suffix to its file format, in order of preference.
_FORMATS = {".parquet": "parquet", "": "parquet", ".json": "json"}

_PLAIN_FILE_READERS = {
    "ratings": lambda root: read_delimited_table(root, "ratings"),
    "movies": lambda root: read_delimited_table(root, "movies"),
    "users": lambda root: read_delimited_table(root, "users"),
    "dataset_files": lambda root: folders.read_delivery_folders(root / "deliveries"),
    "runs": lambda root: folders.read_run_folders(root / "experiments", MODEL_NAME),
    "run_files": lambda root: folders.read_run_file_folders(root / "experiments"),
    "model_versions": lambda root: folders.read_registry_folders(root / "experiments"),
}


def _find_table(root: Location, name: str) -> tuple[Location, str] | None:
    candidates = (
        (root / f"{name}{suffix}", file_format)
        for suffix, file_format in _FORMATS.items()
    )
    return next(
        (
            (location, file_format)
            for location, file_format in candidates
            if location.exists()
        ),
        None,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema from Parquet or JSON Lines, falling back to its raw files."""
    root = Location(spark, data_dir)
    if found := _find_table(root, name):
        location, file_format = found
        return spark.read.load(
            location.path, file_format, TABLE_SCHEMAS[name], mode="FAILFAST"
        )
    if name in _PLAIN_FILE_READERS:
        return _PLAIN_FILE_READERS[name](root)
    raise MissingInputError(f"there is no table {name} in {root}")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing."""
    try:
        return read_table(spark, data_dir, name)
    except MissingInputError:
        return create_small_dataframe(spark, [], TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_dataset(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ratings, movies and users tables."""
    return read_tables(spark, data_dir, "ratings", "movies", "users")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet or JSON table as a file stream with a bounded micro-batch size."""
    found = _find_table(Location(spark, data_dir), name)
    if not found:
        raise MissingInputError(f"there is no table {name} in {data_dir}")
    location, file_format = found
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file stream source requires a directory or a glob, so pass a single-file table as a glob.
    path = (
        location.path
        if location.is_folder()
        else f"{escape_glob(location.parent.path)}/{{{location.name}}}"
    )
    return spark.readStream.load(
        path, file_format, TABLE_SCHEMAS[name], mode="FAILFAST", **rate_limit
    )
