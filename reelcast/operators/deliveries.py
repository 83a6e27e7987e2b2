"""Discover each delivery's data folder, parse and list its files, and select the files to publish."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from reelcast.functions.columns import literal_array
from reelcast.operators.joins import lookup_join, materialize_for_size_estimate
from reelcast.sources.delimited import (
    bad_lines,
    explode_lines,
    is_bad_line,
    filter_by_file_name,
    parse_lines,
)
from reelcast.sources.layouts import (
    DATA_FOLDERS,
    LAYOUTS,
    RATING_FILE,
    STANDARD_FILES,
    TABLE_FILES,
)

BYTES_PER_MB = 1 << 20
FOLDER_KEY = ["delivery_id", "folder"]
FILE_KEY = [*FOLDER_KEY, "file_name"]


def discover_deliveries(files: DataFrame) -> DataFrame:
    """Return each delivery with its ``data_folder``: the first standard folder containing the rating file, or null.

    Only file paths are read, not file contents.
    """
    is_rating_file = col("file_name") == RATING_FILE
    candidates = (
        when(bool_or(is_rating_file & (col("folder") == folder)), folder)
        for folder in DATA_FOLDERS
    )
    return files.groupBy("delivery_id").agg(coalesce(*candidates).alias("data_folder"))


def data_folders(files: DataFrame) -> DataFrame:
    """Return ``delivery_id`` and ``folder`` for each delivery that has a data folder."""
    rating_files = filter_by_file_name(files, RATING_FILE).filter(
        col("folder").isin(*DATA_FOLDERS)
    )
    return discover_deliveries(rating_files).withColumnRenamed("data_folder", "folder")


def filter_to_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Filter files to the given folders. File contents are shuffled only if ``folders`` is too large to broadcast."""
    return lookup_join(
        files,
        materialize_for_size_estimate(folders.select(*FOLDER_KEY)),
        FOLDER_KEY,
        "semi",
    )


def filter_to_data_folders(files: DataFrame) -> DataFrame:
    return filter_to_folders(files, data_folders(files))


def parse_valid_rows(files: DataFrame, *file_names: str) -> DataFrame:
    """Parse the valid lines of the named files into typed rows. The files must share the same layout."""
    return parse_lines(explode_lines(files, *file_names), LAYOUTS[file_names[0]])


def get_table_lines(files: DataFrame) -> DataFrame:
    """Return the lines of the rating, movie and user files."""
    return explode_lines(files, *TABLE_FILES.values())


def build_typed_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse the output of ``get_table_lines`` into three typed tables and a ``quarantine`` table of malformed lines."""
    tables = {
        table_name: parse_lines(
            filter_by_file_name(lines, file_name).drop("file_name"), LAYOUTS[file_name]
        )
        for table_name, file_name in TABLE_FILES.items()
    }
    return tables | {"quarantine": bad_lines(lines, *TABLE_FILES.values())}


def count_lines(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_files``, ``good_lines`` and ``bad_lines`` per group from the output of ``get_table_lines``."""
    return lines.groupBy(*group_cols).agg(
        count_if(col("line_no") == 1).alias("n_files"),
        count_if("is_good").alias("good_lines"),
        count_if(is_bad_line()).alias("bad_lines"),
    )


def _with_expected_files(deliveries: DataFrame, file_names: Iterable[str]) -> DataFrame:
    return deliveries.withColumn("file_name", explode(literal_array(file_names)))


def build_load_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report the load status and the valid and malformed line counts for each delivery's three table files."""
    join_keys = ["delivery_id", "file_name"]
    status = (
        when(isnull("data_folder"), "no_data_folder")
        .when(isnull("n_files"), "missing")
        .otherwise("loaded")
    )
    return (
        _with_expected_files(discover_deliveries(files), TABLE_FILES.values())
        .join(count_lines(lines, join_keys), join_keys, "left")
        .select(
            *join_keys, "data_folder", status.alias("status"), "good_lines", "bad_lines"
        )
        .fillna({"good_lines": 0, "bad_lines": 0})
    )


def build_file_listing(files: DataFrame, prefix: str) -> DataFrame:
    """List the files whose folder starts with ``prefix``, with their sizes and per-delivery totals."""
    size = length("file_bytes").cast("bigint").alias("size_bytes")
    sizes_df = materialize_for_size_estimate(
        files.filter(col("folder").startswith(prefix)).select(
            *FILE_KEY, "modified_at", size
        )
    )
    totals_df = sizes_df.groupBy("delivery_id").agg(
        count("*").alias("delivery_files"),
        (F.sum("size_bytes") / BYTES_PER_MB).alias("delivery_mb"),
    )
    return lookup_join(
        sizes_df.withColumn("size_mb", col("size_bytes") / BYTES_PER_MB),
        totals_df,
        ["delivery_id"],
    )


def _publication_path() -> Column:
    return concat_ws("/", lit("data"), col("delivery_id").cast("string"), "file_name")


def select_publishable_files(files: DataFrame) -> DataFrame:
    """Return ``path`` and ``content`` for the standard files of each delivery that has all three table files."""
    file_counts_df = (
        filter_by_file_name(files, *TABLE_FILES.values()).groupBy(*FOLDER_KEY).count()
    )
    loadable_folders = data_folders(files).join(
        file_counts_df.filter(col("count") == len(TABLE_FILES)), FOLDER_KEY, "semi"
    )
    standard_files = filter_to_folders(
        filter_by_file_name(files, *STANDARD_FILES), loadable_folders
    )
    return standard_files.select(
        _publication_path().alias("path"), col("file_bytes").alias("content")
    )


def build_publication_report(files: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Report the status of each delivery's six standard files from the written paths and sizes in ``manifest_df``."""
    n_published = col("n_published")
    is_published = isnotnull("size_bytes")
    status = (
        when(n_published == 0, "not_loadable")
        .when(is_published, "published")
        .otherwise("missing")
    )
    return (
        _with_expected_files(files.select("delivery_id").distinct(), STANDARD_FILES)
        .withColumn("path", _publication_path())
        .join(manifest_df, "path", "left")
        .withColumn(
            "n_published",
            count("size_bytes").over(Window.partitionBy("delivery_id")).cast("int"),
        )
        .select(
            "delivery_id",
            "file_name",
            status.alias("status"),
            when(is_published, col("path")).alias("target_path"),
            "size_bytes",
            "n_published",
            (n_published == len(STANDARD_FILES)).alias("is_complete"),
            "sha256",
        )
    )
