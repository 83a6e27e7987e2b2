"""Data quality jobs that validate what a sender declares about a delivery against its file contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    spark_partition_id,
    when,
)

from reelcast.frames import run_concurrently
from reelcast.operators import audits, delivered_splits
from reelcast.sources.delimited import format_rating_line
from reelcast.sources.file_sink import write_files
from reelcast.sources.scratch import stage
from reelcast.sources.sinks import output_folder, save_lines
from reelcast.sources.tables import read_table


def check_declared_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile user, item and rating counts with ``u.info`` to detect truncated deliveries or extra records.

    Returns one row per delivery and entity (``noun``), with a ``status`` of ``match``, ``mismatch`` or ``undeclared``.
    """
    return audits.reconcile_declared_totals(
        read_table(spark, data_dir, "dataset_files")
    )


def occupation_dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find occupations that a delivery uses without listing them, or lists without using them.

    Each spelling is encoded as a separate feature, so case or whitespace variants are reported as unlisted.
    """
    return audits.occupation_coverage(read_table(spark, data_dir, "dataset_files"))


def genre_dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered genre flag maps to the standard genre, since flags are read by position.

    Returns 19 rows per delivery, with the sender's name for the flag, whether it matches the standard name
    (``is_same``), and the number of movies with the flag set.
    """
    return audits.genre_coverage(read_table(spark, data_dir, "dataset_files"))


def fold_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delivered test sets, one row per file from ``u1.test`` to ``ub.test``.

    The results show whether folds have equal size and class balance, whether a per-user set has ten rows per user,
    and whether the rows are sorted by user and movie.
    """
    return delivered_splits.split_file_inventory(
        read_table(spark, data_dir, "dataset_files")
    )


def audit_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (user, movie) pairs that two delivered test sets share, which would be tested twice.

    The five folds are compared pairwise, and ``ua`` with ``ub``, whenever both files are in the same directory.
    """
    return delivered_splits.find_split_overlaps(
        read_table(spark, data_dir, "dataset_files")
    )


def audit_fold_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the delivered folds cover every rating exactly once.

    ``n_missing`` counts rows of the ratings file that are in no fold, and ``n_extra`` counts fold rows that are not
    in the ratings file. Duplicates are counted once per occurrence.
    """
    return delivered_splits.audit_fold_coverage(
        read_table(spark, data_dir, "dataset_files")
    )


def derive_base_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the base (training) set for each delivered test file: all ratings not in that file.

    Writes ``base_sets/<delivery>/<folder>/<split>.base``, each tab-separated and sorted by user and movie across
    its part files, and a manifest at the root of ``base_sets``. A rerun overwrites all output.
    """
    files = read_table(spark, data_dir, "dataset_files")
    folder = output_folder(spark, output_dir) / "base_sets"
    sets = delivered_splits.find_derivable_base_sets(files)
    set_path = concat_ws(
        "/",
        col("delivery_id").cast("string"),
        "folder",
        concat("split_name", lit(".base")),
    )
    base, _ = run_concurrently(
        spark,
        lambda: stage(delivered_splits.base_sets(files)),
        lambda: save_lines(sets.select(set_path), folder),
    )

    # Add a placeholder row per set so that empty sets still produce a file. Large sets span several partitions.
    rows = (
        base.withColumn("is_line", lit(True))
        .unionByName(sets, allowMissingColumns=True)
        .orderBy(*base.columns)
    )
    path = concat(
        set_path, lit("/part-"), lpad(spark_partition_id().cast("string"), 7, "0")
    )
    content = (
        when(col("is_line"), concat(format_rating_line(), lit("\n")))
        .otherwise("")
        .cast("binary")
    )
    write_files(rows.withColumns({"path": path, "content": content}), folder)
    return base
