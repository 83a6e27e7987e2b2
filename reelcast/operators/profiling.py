"""Dataset profiling and cleaning: totals, class balance, active users and consecutive ids."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelcast.config import ENGAGEMENT_THRESHOLD, MIN_RATINGS_PER_USER, TEST_SIZE
from reelcast.functions.columns import floor_div, named_struct, total, explode_structs
from reelcast.functions.ratings import engagement
from reelcast.operators.features import is_matched, with_match_status
from reelcast.operators.ranking import with_row_number
from reelcast.operators.splits import to_exact_fraction
from reelcast.operators.years import year_statistics
from reelcast.sources.scratch import stage

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
SKETCH_MERGE_BUCKETS = 256


def _has_both_ids() -> Column:
    return isnotnull("user_id") & isnotnull("movie_id")


def _is_rating_in_range() -> Column:
    return col("rating").between(1, 5)


def compute_class_balance(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    threshold: int = ENGAGEMENT_THRESHOLD,
) -> DataFrame:
    """Compute the rating count, share of all ratings and matched rating count for each label present."""

    def build_class_stats(label: int) -> Column:
        in_class = engagement(threshold) == label
        return named_struct(
            engagement=label,
            n_ratings=count_if(in_class),
            class_share=try_divide(count_if(in_class), count("*")),
            n_joined=count_if(in_class & is_matched()),
        )

    classes = with_match_status(ratings, movies, users).agg(
        array(build_class_stats(0), build_class_stats(1)).alias("classes")
    )
    return classes.select(inline("classes")).filter("n_ratings > 0")


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return the ``name`` and ``n_rows`` of each table."""
    counts = (
        table.agg(lit(name).alias("name"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)


def stage_row_counts(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    test_size: float = TEST_SIZE,
) -> DataFrame:
    """Count the rows left at each pipeline stage from loading to the train/test split, in one pass over the ratings."""
    funnel = with_match_status(ratings, movies, users).agg(
        count("*").alias("ratings"),
        count_if(col("movie_status") == "ok").alias("with_movie"),
        count_if(is_matched()).alias("with_user"),
        count_if(is_matched() & isnotnull("release_year")).alias("year_known"),
    )
    test_fraction = to_exact_fraction(test_size)
    n_feature_rows = when(col("year_known") > 0, col("with_user")).otherwise(0)
    n_test = -floor_div(
        -n_feature_rows.cast("decimal(19, 0)") * test_fraction.numerator,
        test_fraction.denominator,
    )
    stages = {name: col(name) for name in funnel.columns} | {
        "train": n_feature_rows - n_test,
        "test": n_test,
    }
    counts = funnel.select(
        explode_structs(
            named_struct(stage=name, n_rows=n_rows) for name, n_rows in stages.items()
        )
    )
    return counts.union(count_table_rows(movies=movies, users=users))


def dataset_profile(ratings: DataFrame) -> DataFrame:
    """Compute exact totals in one scan, aggregating by (user, movie) pair and then by user and by movie."""
    pair_stats = ratings.groupBy("user_id", "movie_id").agg(
        count("*").alias("n_ratings"),
        _has_both_ids().cast("bigint").alias("n_pairs"),
        count_if(isnull("rating")).alias("n_null_ratings"),
        count_if(~_is_rating_in_range()).alias("n_out_of_range"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("n_ratings", "n_pairs", "n_null_ratings", "n_out_of_range")
    ]
    time_aggs = [
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    ]
    by_id = pair_stats.groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
    id_stats = by_id.agg(
        (grouping("user_id") == 0).alias("is_user"), *sum_aggs, *time_aggs
    )

    def sum_over_users(name: str) -> Column:
        return total(when(col("is_user"), col(name))).alias(name)

    ratings_per_user = when(isnotnull("user_id"), col("n_ratings"))
    return id_stats.agg(
        sum_over_users("n_ratings"),
        count("user_id").alias("n_users"),
        count("movie_id").alias("n_movies"),
        sum_over_users("n_pairs"),
        F.min(ratings_per_user).alias("min_per_user"),
        F.max(ratings_per_user).alias("max_per_user"),
        count_if(ratings_per_user < 20).alias("n_users_under_20"),
        sum_over_users("n_null_ratings"),
        sum_over_users("n_out_of_range"),
        *time_aggs,
    )


def compute_approx_profile(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and pairs per rating value. The ``all`` group merges every group's HLL sketches.

    Partial sketches are first merged in buckets, so no single task has to merge the sketches of every partition.
    """
    merge_bucket = (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane")
    sketch_inputs = {
        "approx_users": col("user_id"),
        "approx_movies": col("movie_id"),
        "approx_pairs": when(_has_both_ids(), xxhash64("user_id", "movie_id")),
    }
    sketches = (
        hll_sketch_agg(ids, SKETCH_BITS).alias(name)
        for name, ids in sketch_inputs.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    )
    rating_group = coalesce(col("rating").cast("string"), lit("other"))
    return (
        ratings.groupBy(
            when(_is_rating_in_range(), col("rating")).alias("rating"), merge_bucket
        )
        .agg(count("*").alias("n_ratings"), *sketches)
        .withColumn("rating_group", explode(array(rating_group, lit("all"))))
        .groupBy("rating_group")
        .agg(F.sum("n_ratings").alias("n_ratings"), *estimates)
    )


def compute_median_year(ratings_with_year: DataFrame) -> DataFrame:
    """Compute the exact median year from a histogram, which is smaller than a quantile sketch for so few values."""
    n_known = col("n_rows") - col("n_filled")
    summary = year_statistics(ratings_with_year).select(
        n_known, "n_filled", "median_year"
    )
    return summary.toDF("n_known", "n_missing", "approx_median")


def compute_user_activity(
    ratings: DataFrame, users: DataFrame, min_ratings: int = MIN_RATINGS_PER_USER
) -> DataFrame:
    """Add ``n_ratings``, ``is_complete`` (no missing fields) and ``is_kept`` (complete, enough ratings) to users."""
    counts = ratings.groupBy("user_id").agg(count("*").alias("n_ratings"))
    has_text_fields = (
        (col("gender") != "") & (col("occupation") != "") & (col("zip_code") != "")
    )
    n_ratings = zeroifnull("n_ratings")
    is_complete = coalesce(isnotnull("age") & has_text_fields, lit(False))
    activity = {
        "n_ratings": n_ratings,
        "is_complete": is_complete,
        "is_kept": is_complete & (n_ratings >= min_ratings),
    }
    return users.join(counts, "user_id", "left").withColumns(activity)


def assign_consecutive_ids(
    dimension: DataFrame, used_ids: DataFrame, key: str
) -> DataFrame:
    """Filter ``dimension`` to the keys in ``used_ids`` and add ``new_<key>``, numbered from 1 in ``key`` order."""
    return stage(
        with_row_number(
            dimension.join(used_ids.select(key), key, "semi"), [key], f"new_{key}"
        )
    )


def get_distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return one row per distinct ``user_id`` and one per distinct ``movie_id`` in one pass. The other id is null."""
    return (
        ratings.groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
        .count()
        .drop("count")
    )
