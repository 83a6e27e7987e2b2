"""Build labelled, encoded feature rows from ratings, movies and users."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    size,
    when,
)

from reelcast.config import ENGAGEMENT_THRESHOLD
from reelcast.errors import EmptyFeatureTableError
from reelcast.frames import spread
from reelcast.functions.columns import named_struct
from reelcast.functions.movies import genre_string, release_year
from reelcast.functions.ratings import engagement
from reelcast.models.encoder import FEATURE_COLUMNS, Encoder
from reelcast.operators.joins import lookup_join
from reelcast.operators.years import impute_years, imputed_year, year_statistics
from reelcast.sources.scratch import stage


def join_dimensions(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    how: str = "inner",
    by_hash: bool = False,
) -> DataFrame:
    """Join ratings to the movie and user dimensions. Null ids never match, and duplicate ratings are kept."""
    with_movies = lookup_join(ratings, movies, ["movie_id"], how, by_hash=by_hash)
    return lookup_join(
        with_movies, users, ["user_id"], how, keys_from=ratings, by_hash=by_hash
    )


def get_matched_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the ratings whose movie and user both exist."""
    return join_dimensions(
        ratings, movies.select("movie_id"), users.select("user_id"), "semi"
    )


def get_ratings_with_release_year(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the matched ratings with their movie's ``release_year``, which is null if the date is malformed."""
    movie_years = movies.select(
        "movie_id", release_year().cast("double").alias("release_year")
    )
    return join_dimensions(ratings, movie_years, users.select("user_id"))


def median_year(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> float | None:
    """Return the median release year over matched ratings, so each movie is weighted by its rating count."""
    return (
        year_statistics(get_ratings_with_release_year(ratings, movies, users))
        .first()
        .median_year
    )


def with_match_status(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``release_year``, ``user_status`` and ``movie_status`` to each rating. A status is ok, unknown or null_id."""
    ok_status = lit("ok")
    known_movies = movies.select(
        "movie_id",
        ok_status.alias("movie_status"),
        release_year().alias("release_year"),
    )
    joined = join_dimensions(
        ratings,
        known_movies,
        users.select("user_id", ok_status.alias("user_status")),
        "left",
    )
    statuses = {
        status: coalesce(status, when(isnull(key), "null_id").otherwise("unknown"))
        for status, key in (("user_status", "user_id"), ("movie_status", "movie_id"))
    }
    return joined.withColumns(statuses)


def is_matched() -> Column:
    """Return whether a row from ``with_match_status`` matched both a user and a movie."""
    return (col("user_status") == "ok") & (col("movie_status") == "ok")


def merged_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    threshold: int = ENGAGEMENT_THRESHOLD,
) -> DataFrame:
    """Return the matched ratings with their label and unencoded movie and user attributes."""
    year = release_year().cast("double").alias("release_year")
    movie_details = movies.select(
        "movie_id", "title", genre_string().alias("genres"), year
    )
    return join_dimensions(ratings, movie_details, users).select(
        *(
            "line_no",
            "user_id",
            "movie_id",
            "rating",
            engagement(threshold).alias("engagement"),
        ),
        *("title", "genres", "age", "gender", "occupation", "zip_code"),
        imputed_year(median_year(ratings, movies, users)).alias("release_year"),
        isnull("release_year").alias("year_filled"),
    )


def encoded_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    encoder: Encoder,
    threshold: int = ENGAGEMENT_THRESHOLD,
) -> DataFrame:
    """Label and encode the matched ratings. Each movie and user is encoded once, before the joins."""
    passthrough_cols = ratings.drop("rating", "rated_at").columns
    joined = join_dimensions(
        ratings,
        encoder.encode_movies(movies),
        encoder.encode_users(users),
        by_hash=True,
    )
    return joined.select(
        *passthrough_cols, engagement(threshold).alias("engagement"), *FEATURE_COLUMNS
    )


@dataclass(frozen=True)
class FeatureTable:
    """Encoded rows with imputed, unscaled years, and an encoder whose scaler is fitted on all the rows."""

    rows: DataFrame
    encoder: Encoder
    n_rows: int
    median_year: float | None

    def require_rows(self) -> "FeatureTable":
        if not self.n_rows:
            raise EmptyFeatureTableError(
                "no rating has a known user and movie, or none of their movies has a year"
            )
        return self

    def with_parts(self, split_id: Column | int) -> "FeatureTable":
        """Add an integer split id as ``part``. A model is trained on all splits except its held-out test split."""
        return replace(
            self, rows=self.rows.withColumn("part", lit(split_id).cast("int"))
        )


def fit_feature_table(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    threshold: int = ENGAGEMENT_THRESHOLD,
    without: Sequence[str] = (),
) -> FeatureTable:
    """Fit the preprocessing and apply it.

    The joined rows are read at least twice, so they are staged. ``without`` lists unneeded columns to drop first.
    """
    encoder = Encoder.fit(users)
    encoded = stage(
        encoded_ratings(
            spread(ratings, "line_no"), movies, users, encoder, threshold
        ).drop(*without)
    )
    year_stats = year_statistics(encoded).first()
    encoded = impute_years(encoded, year_stats.median_year)
    if year_stats.median_year is None:
        return FeatureTable(encoded, encoder, 0, None)
    return FeatureTable(
        encoded,
        encoder.with_scaler(year_stats.year_mean, year_stats.year_scale),
        year_stats.n_rows,
        year_stats.median_year,
    )


def with_feature_vector(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``features``, a struct in MLlib's sparse vector layout with all features in order and the year unscaled."""
    vector = named_struct(
        type=lit(0).cast("tinyint"),
        size=encoder.n_features,
        indices=concat(array(lit(0)), "ones"),
        values=concat(array("release_year"), array_repeat(lit(1.0), size("ones"))),
    )
    return (
        rows.withColumn("ones", encoder.set_features())
        .withColumn("features", vector)
        .drop("ones")
    )


def feature_columns(encoder: Encoder) -> list[Column]:
    """Return one named column per feature of an encoded row, with the year scaled.

    Feature names may differ only in case or contain any character, so each column name combines the feature's index
    with its sanitised name, such as ``f005_children_s``.
    """
    names = (
        re.sub("[^a-z0-9]+", "_", name.lower())[:40].rstrip("_")
        for name in encoder.feature_names
    )
    return [
        value.alias(f"f{i:03d}_{name}")
        for i, (value, name) in enumerate(zip(encoder.feature_values(), names))
    ]
