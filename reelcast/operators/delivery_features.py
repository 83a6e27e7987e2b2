"""Preprocess each delivery as an independent dataset, sharing the same joins and aggregations across deliveries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, posexplode, when

from reelcast.frames import run_concurrently
from reelcast.functions.columns import literal_array
from reelcast.functions.movies import GENRES, genre_flags, release_year
from reelcast.functions.ratings import engagement
from reelcast.functions.users import USER_ATTRIBUTES, explode_user_categories
from reelcast.models.encoder import FEATURE_COLUMNS, USER_FEATURES, YEAR_FEATURE
from reelcast.operators.categories import build_feature_dictionaries
from reelcast.operators.deliveries import (
    data_folders,
    parse_valid_rows,
    filter_to_data_folders,
)
from reelcast.operators.joins import lookup_join
from reelcast.operators.ranking import max_row_per_key
from reelcast.operators.years import year_statistics
from reelcast.sources.layouts import MOVIE_FILE, RATING_FILE, USER_FILE
from reelcast.sources.scratch import stage

_MOVIE_FEATURE_NAMES = (YEAR_FEATURE, *GENRES)


@dataclass(frozen=True)
class DeliveryFeatures:
    """Encoded features and summary statistics for each delivery.

    ``rows`` holds the ratings of the ``ok`` deliveries, encoded with each delivery's own indices from ``dictionary``.
    ``shapes`` has one row per delivery with a data folder: its row and feature counts, year statistics and ``status``.
    """

    rows: DataFrame
    dictionary: DataFrame
    shapes: DataFrame

    def feature_names(self) -> DataFrame:
        """Return ``feature_no`` and ``feature_name`` for every feature of each ``ok`` delivery."""
        ok_deliveries = self.shapes.filter("status = 'ok'").select("delivery_id")
        movie_features = posexplode(literal_array(_MOVIE_FEATURE_NAMES)).alias(
            "feature_no", "feature_name"
        )
        user_features_df = self.dictionary.join(
            ok_deliveries, "delivery_id", "semi"
        ).select("delivery_id", "feature_no", "feature_name")
        return ok_deliveries.select("delivery_id", movie_features).union(
            user_features_df
        )


def _deduplicate_by_id(df: DataFrame, id_col: str, *columns: Column | str) -> DataFrame:
    latest_df = max_row_per_key(
        df.select("delivery_id", id_col, "line_no", *columns),
        ["delivery_id", id_col],
        ["line_no"],
    )
    return stage(latest_df.drop("line_no")).dropna(subset=id_col)


def _label_ratings(files: DataFrame) -> DataFrame:
    ratings = parse_valid_rows(files, RATING_FILE)
    return stage(
        ratings.select(
            "delivery_id",
            "line_no",
            "user_id",
            "movie_id",
            engagement().alias("engagement"),
        )
    )


def _encode_movies(files: DataFrame) -> DataFrame:
    feature_cols = release_year().cast("double").alias(
        "release_year"
    ), genre_flags().alias("genre_flags")
    return _deduplicate_by_id(
        parse_valid_rows(files, MOVIE_FILE), "movie_id", *feature_cols
    )


def _encode_users(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the users with their three feature indices, and the dictionaries used to encode them."""
    users = _deduplicate_by_id(
        parse_valid_rows(files, USER_FILE), "user_id", *USER_ATTRIBUTES
    )
    dictionary_df = build_feature_dictionaries(users, "delivery_id")
    # Null is its own category. Delivered fields are never empty strings, so "" is a safe null sentinel in the join.
    join_keys = ["delivery_id", "attribute_name", "category"]
    null_fill = {"category": ""}
    categories_df = users.select(
        "delivery_id", "user_id", explode_user_categories()
    ).fillna(null_fill)
    indexed_df = lookup_join(
        categories_df,
        dictionary_df.select(*join_keys, "feature_no").fillna(null_fill),
        join_keys,
    )
    feature_cols = (
        F.max(when(col("attribute_name") == attribute, col("feature_no"))).alias(name)
        for attribute, name in zip(USER_ATTRIBUTES.values(), USER_FEATURES)
    )
    return (
        stage(indexed_df.groupBy("delivery_id", "user_id").agg(*feature_cols)),
        dictionary_df,
    )


def _compute_delivery_stats(
    deliveries: DataFrame, features_df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    join_keys = ["delivery_id"]
    return (
        deliveries.join(year_statistics(features_df, join_keys), join_keys, "left")
        .join(
            features_df.groupBy(join_keys).agg(F.sum("engagement").alias("n_engaged")),
            join_keys,
            "left",
        )
        .join(
            dictionary_df.groupBy(join_keys).agg(count("*").alias("n_categories")),
            join_keys,
            "left",
        )
        .fillna({"n_rows": 0, "n_engaged": 0, "n_categories": 0})
        .select(
            *("delivery_id", "n_rows", "n_engaged", "median_year"),
            (col("n_categories") + len(_MOVIE_FEATURE_NAMES))
            .cast("int")
            .alias("n_features"),
            when(isnull("median_year"), "empty").otherwise("ok").alias("status"),
            *("year_mean", "year_scale"),
        )
    )


def build_delivery_features(files: DataFrame) -> DeliveryFeatures:
    """Join each delivery's ratings with its movies and users, and impute missing years with the delivery's median.

    Movies and users with a null ID are dropped, and the rest are deduplicated by ID, keeping the last line.
    A delivery is marked ``empty`` if none of its joined ratings has a release year.
    """
    data_files = filter_to_data_folders(files)
    steps = (
        partial(step, data_files)
        for step in (_label_ratings, _encode_movies, _encode_users)
    )
    ratings, movies, (users, dictionary_df) = run_concurrently(
        files.sparkSession, *steps
    )
    with_movies_df = lookup_join(ratings, movies, ["delivery_id", "movie_id"])
    joined_df = lookup_join(
        with_movies_df, users, ["delivery_id", "user_id"], keys_from=ratings
    )
    features_df = stage(joined_df.select(*ratings.columns, *FEATURE_COLUMNS))

    stats_df = stage(
        _compute_delivery_stats(data_folders(files), features_df, dictionary_df)
    )
    with_median_df = lookup_join(
        features_df,
        stats_df.filter("status = 'ok'").select("delivery_id", "median_year"),
        ["delivery_id"],
    )
    imputed_df = with_median_df.withColumn(
        "release_year", coalesce("release_year", "median_year")
    ).drop("median_year")
    return DeliveryFeatures(imputed_df, dictionary_df, stats_df)
