"""Jobs that profile the dataset and clean it for release."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.config import ENGAGEMENT_THRESHOLD, MIN_RATINGS_PER_USER, TEST_SIZE
from reelcast.frames import run_concurrently
from reelcast.operators import profiling
from reelcast.operators.features import (
    get_ratings_with_release_year,
    join_dimensions,
    get_matched_ratings,
)
from reelcast.operators.joins import lookup_join
from reelcast.sources.layouts import TOTALS_FILE
from reelcast.sources.scratch import in_workspace, stage
from reelcast.sources.sinks import output_folder, save_tables
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_dataset, read_table, read_tables


def _resolve_dataset_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Location:
    """Resolve the output folder, rejecting ``data_dir`` to avoid overwriting input tables with the same names."""
    output = output_folder(spark, output_dir)
    if output.is_same_as(Location(spark, data_dir)):
        raise ValueError(
            "the output folder must differ from the data folder, whose tables it would replace"
        )
    return output


def class_balance(
    spark: SparkSession, data_dir: str, *, threshold: int = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Compute the engagement class distribution, which gives the majority-class baseline accuracy.

    ``n_joined`` is the row count per class after dropping ratings that lack a matching user or movie.
    """
    return profiling.compute_class_balance(*read_dataset(spark, data_dir), threshold)


def stage_row_counts(
    spark: SparkSession, data_dir: str, *, test_size: float = TEST_SIZE
) -> DataFrame:
    """Count the rows at each stage of the training pipeline to show where rows are dropped.

    The stages are the three source tables, ``with_movie``, ``with_user``, ``year_known``, and the expected ``train``
    and ``test`` splits.
    """
    return profiling.stage_row_counts(*read_dataset(spark, data_dir), test_size)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single row of exact summary statistics for the rating table.

    Includes distinct user, movie and pair counts, the minimum and maximum ratings per user, the number of users with
    fewer than 20 ratings, null and out-of-range rating counts, and the rating timestamp range.
    """
    return profiling.dataset_profile(read_table(spark, data_dir, "ratings"))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, movie and pair counts to within a few percent when exact profiling is too expensive.

    Returns a row for each rating from 1 to 5, for ``other`` values and for ``all``. Only sketches are shuffled.
    """
    return profiling.compute_approx_profile(read_table(spark, data_dir, "ratings"))


def approx_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median release year used for imputation from a compact summary, avoiding a full sort.

    ``n_known`` and ``n_missing`` count the joined ratings with and without a release year.
    """
    return profiling.compute_median_year(
        get_ratings_with_release_year(*read_dataset(spark, data_dir))
    )


def filter_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_ratings: int = MIN_RATINGS_PER_USER,
) -> DataFrame:
    """Write ``users`` and ``ratings`` for users with a complete profile and at least ``min_ratings`` ratings."""
    output = _resolve_dataset_output_folder(spark, data_dir, output_dir)
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    activity = stage(profiling.compute_user_activity(ratings, users, min_ratings))
    active_users = activity.filter("is_kept").select(*users.columns)
    active_user_ratings = lookup_join(
        ratings, active_users.select("user_id"), ["user_id"], "semi"
    ).select(*ratings.columns)
    save_tables(output, users=active_users, ratings=active_user_ratings)
    return activity.select("user_id", "n_ratings", "is_complete", "is_kept")


@in_workspace
def renumber_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign consecutive IDs starting at 1 to users and movies with ratings, as required for a dataset release.

    Writes ``ratings``, ``movies`` and ``users`` with the new IDs, the last two with ``original_id``, and their
    row counts to ``u.info``.
    """
    output = _resolve_dataset_output_folder(spark, data_dir, output_dir)
    ratings, movies, users = read_dataset(spark, data_dir)
    referenced_ids = stage(
        profiling.get_distinct_ids(get_matched_ratings(ratings, movies, users))
    )
    renumbered_movies, renumbered_users = run_concurrently(
        spark,
        lambda: profiling.assign_consecutive_ids(movies, referenced_ids, "movie_id"),
        lambda: profiling.assign_consecutive_ids(users, referenced_ids, "user_id"),
    )
    id_mappings = renumbered_movies.select(
        "movie_id", "new_movie_id"
    ), renumbered_users.select("user_id", "new_user_id")
    renumbered_ratings = join_dimensions(ratings, *id_mappings).select(
        "line_no", "new_user_id", "new_movie_id", "rating", "rated_at"
    )
    saved_tables = save_tables(
        output,
        users=renumbered_users.withColumnsRenamed(
            {"user_id": "original_id", "new_user_id": "user_id"}
        ),
        movies=renumbered_movies.withColumnsRenamed(
            {"movie_id": "original_id", "new_movie_id": "movie_id"}
        ),
        ratings=renumbered_ratings.withColumnsRenamed(
            {"new_user_id": "user_id", "new_movie_id": "movie_id"}
        ),
    )
    n_users, n_movies, n_ratings = run_concurrently(
        spark, *(table.count for table in saved_tables.values())
    )
    (output / TOTALS_FILE).write_bytes(
        f"{n_users} users\n{n_movies} items\n{n_ratings} ratings\n".encode()
    )
    return saved_tables["ratings"].toDF(*renumbered_ratings.columns)
