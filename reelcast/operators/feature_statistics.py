"""Feature metadata, and feature statistics over ratings and requests.

No model is involved, so the feature list stays a DataFrame used in joins and can hold any number of features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    grouping,
    inline,
    lit,
    nullifzero,
    sqrt,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from reelcast.config import ENGAGEMENT_THRESHOLD
from reelcast.frames import create_small_dataframe
from reelcast.functions.columns import literal_array, named_struct, total
from reelcast.functions.movies import GENRES, genre_list, genre_string, release_year
from reelcast.functions.ratings import engagement
from reelcast.functions.users import USER_ATTRIBUTES
from reelcast.models.encoder import YEAR_FEATURE
from reelcast.operators.categories import build_feature_dictionaries
from reelcast.operators.features import join_dimensions
from reelcast.operators.years import year_statistics
from reelcast.sources.scratch import stage

_GENRE = "Genre"
_FEATURE_SCHEMA = "feature_no int, feature_name string, feature_type string, value struct<attribute string, category string>"


def build_feature_list(users: DataFrame) -> DataFrame:
    """List each feature's index, name and type, and the (attribute, category) ``value`` that activates it."""
    static_features = [
        (YEAR_FEATURE, "double", None),
        *((genre, "long", (_GENRE, genre)) for genre in GENRES),
    ]
    records = (
        {
            "feature_no": index,
            "feature_name": name,
            "feature_type": dtype,
            "value": value,
        }
        for index, (name, dtype, value) in enumerate(static_features)
    )
    movie_features = create_small_dataframe(
        users.sparkSession, records, _FEATURE_SCHEMA
    )
    value = named_struct(attribute=col("attribute_name"), category=col("category"))
    return movie_features.union(
        build_feature_dictionaries(users).select(
            "feature_no", "feature_name", lit("double"), value
        )
    )


def _compute_marginal_counts(df: DataFrame, group_col: str) -> DataFrame:
    """Count rows per ``group_col`` and each of release year, genres and user profile, in a single pass."""
    column_sets = (["release_year"], ["genres"], list(USER_ATTRIBUTES))
    grouped = df.groupingSets(
        [[group_col, *columns] for columns in column_sets],
        group_col,
        *sum(column_sets, [])
    )
    grouping_flags = (grouping("release_year") == 0).alias("is_year"), (
        grouping("age") == 0
    ).alias("is_profile")
    return stage(grouped.agg(count("*").alias("count"), *grouping_flags))


def _explode_feature_values(marginals: DataFrame) -> DataFrame:
    """Explode each genre set or user profile into one row per feature ``value``."""
    genres = transform(
        "genres", lambda genre: named_struct(attribute=_GENRE, category=genre)
    )
    profile_values = (
        named_struct(attribute=name, category=col(column).cast("string"))
        for column, name in USER_ATTRIBUTES.items()
    )
    return marginals.withColumn(
        "value",
        explode(when(col("is_profile"), array(*profile_values)).otherwise(genres)),
    )


def _compute_rating_marginals(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, threshold: int
) -> DataFrame:
    year = release_year().cast("double").alias("release_year")
    joined = join_dimensions(
        ratings, movies.select("movie_id", genre_string().alias("genres"), year), users
    )
    marginals = _compute_marginal_counts(
        joined.withColumn("engagement", engagement(threshold)), "engagement"
    )
    return marginals.withColumn("genres", genre_list("genres"))


def compute_engagement_rates(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    threshold: int = ENGAGEMENT_THRESHOLD,
) -> DataFrame:
    """For each binary feature, count the matched ratings that have it and compute their engaged count and share."""
    count_aggs = total("count").alias("n_rows"), total(
        col("count") * col("engagement")
    ).alias("n_engaged")
    counts = (
        _explode_feature_values(
            _compute_rating_marginals(ratings, movies, users, threshold)
        )
        .groupBy("value")
        .agg(*count_aggs)
    )
    rates = (
        build_feature_list(users)
        .filter("feature_no > 0")
        .join(counts, "value", "left")
        .fillna(0)
    )
    share = try_divide("n_engaged", "n_rows").alias("engaged_share")
    return rates.select("feature_no", "feature_name", "n_rows", "n_engaged", share)


def compute_monthly_drift(
    valid_requests: DataFrame, ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare each feature's monthly mean in ``valid_requests`` with its mean in the training data.

    ``mean_shift`` is the difference divided by the training standard deviation, or by 1 if that is 0.
    """
    train_marginals = _compute_rating_marginals(
        ratings, movies, users, ENGAGEMENT_THRESHOLD
    )
    year_stats = year_statistics(
        train_marginals.filter("is_year"), weight=col("count")
    ).first()
    request_cols = {
        "request_month": trunc("received_at", "month"),
        "genres": array_sort(array_distinct("genres")),
    }
    request_marginals = _compute_marginal_counts(
        valid_requests.withColumns(request_cols), "request_month"
    )

    is_year = col("feature_no") == 0
    train_mean = col("train_mean")
    train_counts = (
        _explode_feature_values(train_marginals)
        .groupBy("value")
        .agg(F.sum("count").alias("n_trained"))
    )
    share = try_divide(zeroifnull("n_trained"), lit(year_stats.n_rows))
    stddev = coalesce(nullifzero(sqrt(train_mean * (1 - train_mean))), lit(1.0))
    features = (
        build_feature_list(users)
        .filter(lit(year_stats.median_year is not None))
        .join(train_counts, "value", "left")
        .withColumn("train_mean", when(is_year, year_stats.year_mean).otherwise(share))
        .withColumn("deviation", when(is_year, year_stats.year_scale).otherwise(stddev))
    )

    # The number of months is bounded, so their totals can be collected into a literal array and exploded per feature.
    year_sum = F.sum(col("release_year").cast("double") * col("count")).alias(
        "year_sum"
    )
    by_month = request_marginals.filter("is_year").groupBy(
        unix_date("request_month").alias("day_no")
    )
    monthly_totals = [
        row.asDict()
        for row in by_month.agg(F.sum("count").alias("n_requests"), year_sum).collect()
    ]
    exploded_months = inline(
        literal_array(
            monthly_totals, "struct<day_no: int, n_requests: bigint, year_sum: double>"
        )
    )
    request_counts = (
        _explode_feature_values(request_marginals)
        .groupBy("request_month", "value")
        .agg(F.sum("count").alias("n_sent"))
    )
    request_mean = when(is_year, col("year_sum")).otherwise(zeroifnull("n_sent")) / col(
        "n_requests"
    )
    return (
        features.select("*", exploded_months)
        .withColumn("request_month", date_from_unix_date("day_no"))
        .join(request_counts, ["request_month", "value"], "left")
        .withColumns(
            {
                "request_mean": request_mean,
                "mean_shift": (request_mean - train_mean) / col("deviation"),
            }
        )
        .select(
            "request_month",
            "feature_no",
            "feature_name",
            "n_requests",
            "request_mean",
            train_mean,
            "mean_shift",
        )
    )
