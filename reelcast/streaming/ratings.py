"""Streaming jobs over ratings: feature rows, daily class balance, and per-user test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod

from reelcast.frames import run_concurrently
from reelcast.functions.columns import floor_div
from reelcast.functions.ratings import engagement
from reelcast.functions.time import SECONDS_PER_DAY
from reelcast.models.store import ModelStore
from reelcast.operators.features import join_dimensions
from reelcast.operators.splits import first_ratings_per_user
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.scratch import stage
from reelcast.sources.sinks import output_folder
from reelcast.sources.tables import read_tables, stream_table
from reelcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_location,
    upsert_aggregates,
    run_stream,
)

FEATURE_ROWS_SCHEMA = (
    "line_no bigint, engagement int, year_scaled double, genre_flags string, "
    "gender_feature int, age_feature int, occupation_feature int"
)
USER_TEST_SETS_SCHEMA = "user_id bigint, user_index int, split_name string, line_no bigint, movie_id bigint, rating int"

# Part of the test sets' storage layout: the bucket count can't be changed for an existing table.
USER_BUCKETS = 64


def stream_feature_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Label and encode incoming ratings for the latest stored model, appending them to ``feature_rows``.

    Movies, users and the model are snapshotted at startup. Missing years stay null, since a stream has no
    median to impute them with.
    """
    movies, users, stored_models = read_tables(
        spark, data_dir, "movies", "users", "stored_models"
    )
    encoder = ModelStore(stored_models).newest_encoder()
    encoded_movies, encoded_users = run_concurrently(
        spark,
        lambda: stage(encoder.encode_movies(movies)),
        lambda: stage(encoder.encode_users(users)),
    )
    table = CommitTable(
        output_folder(spark, output_dir) / "feature_rows", FEATURE_ROWS_SCHEMA
    )

    def append_features(ratings: DataFrame, batch_id: int) -> None:
        joined = join_dimensions(ratings, encoded_movies, encoded_users)
        table.commit(
            joined.withColumns(
                {"engagement": engagement(), "year_scaled": encoder.year_scaled()}
            ),
            batch_id,
        )

    run_stream(
        stream_table(spark, data_dir, "ratings", pace.files_per_batch),
        append_features,
        checkpoint_location(table),
        pace,
    )
    return table.read()


def stream_daily_class_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the daily engagement rate of incoming ratings into ``daily_class_balance``.

    ``day_no`` is UTC days since the Unix epoch. Late ratings update their event day; null timestamps are dropped.
    """
    daily_balance = (
        stream_table(spark, data_dir, "ratings", pace.files_per_batch)
        .filter("rated_at IS NOT NULL")
        .groupBy(floor_div(col("rated_at"), SECONDS_PER_DAY).alias("day_no"))
        .agg(count("*").alias("n_ratings"), F.sum(engagement()).alias("n_engaged"))
        .withColumn("engaged_share", col("n_engaged") / col("n_ratings"))
    )
    return upsert_aggregates(
        daily_balance,
        ["day_no"],
        output_folder(spark, output_dir) / "daily_class_balance",
        pace,
    )


def stream_user_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain two test sets of ten ratings per user in ``user_test_sets``, regardless of arrival order.

    The output table serves as the state: a user's first 20 ratings can be recomputed from the stored 20 and the
    new ones. Each batch reads only its users' buckets and upserts only the changed rows, so a user's state stops
    growing once both sets are full.
    """
    ratings = stream_table(spark, data_dir, "ratings", pace.files_per_batch).drop(
        "rated_at"
    )
    table_dir = output_folder(spark, output_dir) / "user_test_sets"
    bucket = pmod(F.hash("user_id"), lit(USER_BUCKETS))
    table = CommitTable(
        table_dir, USER_TEST_SETS_SCHEMA, ["user_id", "user_index"], bucket
    )

    def upsert_test_sets(batch_df: DataFrame, batch_id: int) -> None:
        (affected_buckets,) = batch_df.agg(collect_set(bucket)).first()
        existing = table.read(affected_buckets).join(
            batch_df.select("user_id").distinct(), "user_id", "semi"
        )
        updated = first_ratings_per_user(
            batch_df.unionByName(existing.select(*batch_df.columns))
        )
        table.commit(updated.join(existing, [*table.key, "line_no"], "anti"), batch_id)

    run_stream(ratings, upsert_test_sets, checkpoint_location(table), pace)
    return table.read()
