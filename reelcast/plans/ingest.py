"""Ingestion jobs that parse and load delivered files and upsert them into the rating and user tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelcast.frames import cached, run_concurrently
from reelcast.functions.movies import genre_string
from reelcast.operators import deliveries, merging
from reelcast.operators.delivery_features import build_delivery_features
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.delimited import bad_lines, explode_lines, parse_lines
from reelcast.sources.layouts import (
    MOVIE_FILE,
    RATING_FILE,
    RATING_LAYOUT,
    TABLE_FILES,
    USER_FILE,
    USER_LAYOUT,
)
from reelcast.sources.sinks import output_folder, save_tables
from reelcast.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

MERGED_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating bigint, rated_at bigint, delivery_id bigint, line_no bigint"
UNMERGED_RATINGS_SCHEMA = (
    "delivery_id bigint, line_no bigint, raw_line string, reason string"
)
MERGED_USERS_SCHEMA = (
    "user_id bigint, age bigint, gender string, occupation string, zip_code string, "
    "modified_at timestamp_ntz, delivery_id bigint, line_no bigint"
)

_LINE_KEY = ("delivery_id", "folder", "line_no")


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all delivered rating files, in any folder, into numeric columns.

    Each row retains its delivery, folder and line number for lineage. Values are not range-checked and rows are
    not deduplicated. See ``list_bad_lines`` for the malformed lines.
    """
    files = read_table(spark, data_dir, "dataset_files")
    return deliveries.parse_valid_rows(files, RATING_FILE).select(
        *_LINE_KEY, *RATING_LAYOUT.fields
    )


def read_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all delivered movie files, replacing the 19 genre flags with a string of names.

    Text is decoded from Latin-1 and otherwise unchanged. Dates remain strings and empty fields become null.
    """
    movies = deliveries.parse_valid_rows(
        read_table(spark, data_dir, "dataset_files"), MOVIE_FILE
    )
    movie_cols = ("movie_id", "title", "release_date", "video_release_date", "info_url")
    return movies.select(*_LINE_KEY, *movie_cols, genre_string().alias("genres"))


def read_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all delivered user files into user profiles.

    Postal codes remain strings to preserve leading zeros and letters. Users are not deduplicated.
    """
    files = read_table(spark, data_dir, "dataset_files")
    return deliveries.parse_valid_rows(files, USER_FILE).select(
        *_LINE_KEY, *USER_LAYOUT.fields
    )


def list_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines in delivered rating, movie and user files for reporting to data providers.

    ``reason`` is ``field_count`` if a line has too many or too few fields. Otherwise it is ``not_integer``, and
    ``bad_field`` is the position of the first invalid field.
    """
    files = read_table(spark, data_dir, "dataset_files").drop("modified_at")
    return bad_lines(deliveries.get_table_lines(files), *TABLE_FILES.values())


def list_dataset_files(
    spark: SparkSession, data_dir: str, *, prefix: str = "dataset"
) -> DataFrame:
    """List the delivered files whose folder starts with ``prefix``, with their sizes.

    Each row also includes the count and total size in megabytes of the files listed for its delivery.
    """
    return deliveries.build_file_listing(
        read_table(spark, data_dir, "dataset_files"), prefix
    )


def load_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivery's rating, movie and user files into typed tables and return a per-file load report.

    Only the delivery's data folder is read. Writes ``ratings``, ``movies`` and ``users`` tagged by delivery,
    malformed lines to ``quarantine``, and ``report``, where files that could not be loaded have status ``missing``
    or ``no_data_folder``. Reruns overwrite all five tables, so the load is idempotent.
    """
    files = read_table(spark, data_dir, "dataset_files")
    output = output_folder(spark, output_dir)
    with cached(
        deliveries.get_table_lines(deliveries.filter_to_data_folders(files))
    ) as lines:
        tables = deliveries.build_typed_tables(lines) | {
            "report": deliveries.build_load_report(files, lines)
        }
        report = save_tables(output, **tables)["report"]
    if not report.filter("status != 'loaded'").isEmpty():
        log.warning(
            "some deliveries couldn't be loaded in full; they are listed in %s",
            output / "report",
        )
    return report


def preprocess_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a separate feature matrix from each delivery's raw files and return the matrix shapes.

    Writes ``features`` and ``feature_names`` for the deliveries whose status is ``ok``. A delivery is ``empty``
    if none of its ratings matches both a user and a movie with a known release year.
    """
    delivery_features = build_delivery_features(
        read_table(spark, data_dir, "dataset_files")
    )
    save_tables(
        output_folder(spark, output_dir),
        features=delivery_features.rows,
        feature_names=delivery_features.feature_names(),
    )
    return delivery_features.shapes.drop("year_mean", "year_scale")


def merge_delivered_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``ratings`` and all delivered ratings into ``merged_ratings``, keeping the latest per user and movie.

    Only changed rows are written. Malformed lines and rows with a null user or movie ID go to ``quarantine``, which
    retains the rejected rows of earlier deliveries until those deliveries are resent.
    """
    ratings, files = read_tables(spark, data_dir, "ratings", "dataset_files")
    output = output_folder(spark, output_dir)
    table = CommitTable(
        output / "merged_ratings", MERGED_RATINGS_SCHEMA, key=["user_id", "movie_id"]
    )
    quarantine = CommitTable(
        output / "quarantine", UNMERGED_RATINGS_SCHEMA, key=["delivery_id", "line_no"]
    )
    previously_rejected_df = (
        quarantine.read()
        .filter("delivery_id IS NOT NULL")
        .join(files, "delivery_id", "anti")
    )
    lines = explode_lines(deliveries.filter_to_data_folders(files), RATING_FILE)
    run_concurrently(
        spark,
        lambda: table.commit(
            merging.get_ratings_to_upsert(
                ratings, parse_lines(lines, RATING_LAYOUT), table.read()
            )
        ),
        lambda: quarantine.replace(
            previously_rejected_df.union(merging.get_rejected_ratings(ratings, lines))
        ),
    )
    return table.read().drop("line_no")


def upsert_delivered_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``users`` and all delivered profiles into ``merged_users`` and report each user's change type.

    Stored rows retain their source metadata, so a late-arriving older delivery cannot overwrite newer profiles.
    """
    users, files = read_tables(spark, data_dir, "users", "dataset_files")
    table = CommitTable(
        output_folder(spark, output_dir) / "merged_users",
        MERGED_USERS_SCHEMA,
        key=["user_id"],
    )
    delivered_users = deliveries.parse_valid_rows(
        deliveries.filter_to_data_folders(files), USER_FILE
    )
    return merging.classify_profile_changes(
        table.upsert(merging.get_latest_profiles(users, delivered_users, table.read())),
        users,
    )
