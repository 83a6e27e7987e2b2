"""Jobs that build the feature table and inspect or persist its intermediate results."""

import logging

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size
from pyspark.sql.types import StructType

from reelcast.config import ENGAGEMENT_THRESHOLD
from reelcast.errors import MalformedInputError
from reelcast.frames import run_concurrently
from reelcast.functions.movies import genre_list, genre_string
from reelcast.models.artifacts import save_encoder
from reelcast.operators import categories, feature_statistics, features, years
from reelcast.operators.profiling import count_table_rows
from reelcast.sources.sinks import output_folder, save_table
from reelcast.sources.tables import read_dataset, read_table

log = logging.getLogger(__name__)


def _find_malformed_dates(movies: DataFrame) -> DataFrame:
    return (
        years.parse_movie_years(movies)
        .filter("date_status = 'malformed'")
        .select("movie_id", "release_date")
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: int = ENGAGEMENT_THRESHOLD,
    require_rows: bool = False,
) -> DataFrame:
    """Build the labelled feature table used to train all models from ratings, movies and users.

    Writes the ``features`` table, whose ``features`` column holds the feature vector (see ``read_feature_vectors``);
    the feature names, scaler and both encodings to ``encoder``; and the reports ``malformed_dates`` and
    ``counts`` (row counts per table and class). An empty feature table is never written: it is returned with a
    warning, or an error is raised if ``require_rows`` is set.
    """
    ratings, movies, users = read_dataset(spark, data_dir)
    output = output_folder(spark, output_dir)
    table, _ = run_concurrently(
        spark,
        lambda: features.fit_feature_table(ratings, movies, users, threshold),
        lambda: save_table(_find_malformed_dates(movies), output / "malformed_dates"),
    )
    if not table.n_rows:
        log.warning("the feature table is empty and was not written")
        return table.require_rows().rows if require_rows else table.rows

    features_df = save_table(
        features.with_feature_vector(table.rows, table.encoder), output / "features"
    )
    save_encoder(table.encoder, output / "encoder")
    class_dfs = {
        "engaged": features_df.filter("engagement = 1"),
        "not_engaged": features_df.filter("engagement = 0"),
    }
    save_table(
        count_table_rows(
            ratings=ratings,
            movies=movies,
            users=users,
            features=features_df,
            **class_dfs,
        ),
        output / "counts",
    )
    log.info(
        "wrote %d rows of %d features to %s",
        table.n_rows,
        table.encoder.n_features,
        output / "features",
    )
    return features_df.drop("features")


def read_feature_vectors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by ``build_feature_table``, with ``features`` as an MLlib vector column."""
    base_schema = StructType.fromDDL(
        "line_no bigint, user_id bigint, movie_id bigint, engagement int"
    )
    return spark.read.schema(base_schema.add("features", VectorUDT())).parquet(
        f"{output_dir}/features"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, *, threshold: int = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Return the feature table in wide format, with one column per feature and a standardised release year."""
    table = features.fit_feature_table(*read_dataset(spark, data_dir), threshold)
    return table.rows.select(
        "line_no",
        "user_id",
        "movie_id",
        "engagement",
        *features.feature_columns(table.encoder),
    )


def movie_genre_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genres as a pipe-delimited string, such as ``Comedy|Drama``.

    Only flags equal to 1 are included. Movies with no genres get an empty string.
    """
    genres_df = read_table(spark, data_dir, "movies").select(
        "movie_id", "title", genre_string().alias("genres")
    )
    return genres_df.withColumn("n_genres", size(genre_list("genres")))


def movie_release_years(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the year from each movie's release date, with a ``date_status`` of ok, missing or malformed.

    Training treats malformed dates as missing. With ``strict``, they raise ``MalformedInputError`` instead.
    """
    movies = read_table(spark, data_dir, "movies")
    if strict and (
        malformed := _find_malformed_dates(movies).orderBy("movie_id").first()
    ):
        raise MalformedInputError(
            f"movie {malformed.movie_id} has the malformed release date {malformed.release_date!r}"
        )
    return years.parse_movie_years(movies).drop("release_date")


def merge_ratings(
    spark: SparkSession, data_dir: str, *, threshold: int = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Label each rating and join it with the movie's title, genres and year and the user's profile.

    Returns the training rows before encoding, for inspection and ad-hoc analysis. ``year_filled`` flags rows whose
    year was imputed with the median.
    """
    return features.merged_ratings(*read_dataset(spark, data_dir), threshold)


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings excluded from training because they lack a matching user or movie.

    ``user_status`` and ``movie_status`` are each ``ok``, ``unknown`` or ``null_id``.
    """
    unmatched_df = features.with_match_status(*read_dataset(spark, data_dir)).filter(
        ~features.is_matched()
    )
    return unmatched_df.select(
        "line_no", "user_id", "movie_id", "user_status", "movie_status"
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the user encoding and return the ordered gender, age and occupation categories with their user counts.

    Writes ``category_dictionary``, from which ``Encoder.from_dictionary`` restores the encoding.
    """
    dictionary = categories.category_dictionary(read_table(spark, data_dir, "users"))
    return save_table(
        dictionary, output_folder(spark, output_dir) / "category_dictionary"
    )


def feature_signature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model input signature for the current data: each feature's index, name and type.

    The signature is derived from user attribute values, so it changes as they do. It is saved to ``signature`` with
    every feature marked required.
    """
    feature_list_df = feature_statistics.build_feature_list(
        read_table(spark, data_dir, "users")
    )
    signature = (
        feature_list_df.drop("value")
        .withColumn("required", lit(True))
        .orderBy("feature_no")
    )
    return save_table(signature, output_folder(spark, output_dir) / "signature").drop(
        "required"
    )


def scale_release_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the release year of the training rows so its scale is comparable to the binary features.

    Missing years are imputed with the median first. The median, mean and scale are saved to ``year_scaler``.
    """
    ratings_with_year = features.get_ratings_with_release_year(
        *read_dataset(spark, data_dir)
    )
    stats = save_table(
        years.year_statistics(ratings_with_year),
        output_folder(spark, output_dir) / "year_scaler",
    ).first()
    mean = lit(stats.year_mean).cast("double")
    scale = lit(stats.year_scale).cast("double")
    scaling_cols = {
        "year_mean": mean,
        "year_scale": scale,
        "year_scaled": (col("release_year") - mean) / scale,
    }
    return (
        years.impute_years(ratings_with_year, stats.median_year)
        .select("line_no", "release_year")
        .withColumns(scaling_cols)
    )


def feature_engagement_rates(
    spark: SparkSession, data_dir: str, *, threshold: int = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Compute engagement rates by genre and user category for exploratory analysis.

    Returns the training row count, engaged count and rate per binary feature. The rate is null if no row has it set.
    """
    return feature_statistics.compute_engagement_rates(
        *read_dataset(spark, data_dir), threshold
    )
