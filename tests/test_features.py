"""Tests for the feature table and its saved artifacts against hand-computed results."""

import numpy as np
import pytest

from reelcast.errors import EmptyFeatureTableError, MalformedInputError
from reelcast.functions.movies import GENRES
from reelcast.models.artifacts import load_encoder
from reelcast.models.encoder import Encoder
from reelcast.plans import features, profiling
from reelcast.sources.storage import Location
from tests import textbook
from tests.support import (
    JOB_SQL,
    assert_matches_sql,
    movie,
    read_rows,
    collect_sorted_rows,
    write_tables,
)

YEARS = np.array([1995, 1990, 1995, 1992.5, 1980])
ENCODER = Encoder(
    GENRES, ("F", "M"), (7, 10, 11, 65), ("other", "student", "writer", None)
)


def flags(*genres: str) -> str:
    return "".join(str(int(genre in genres)) for genre in GENRES)


def test_build_feature_table_returns_features_and_saves_artifacts(spark, tiny, output):
    assert collect_sorted_rows(
        features.build_feature_table(spark, tiny, str(output))
    ) == [
        (1, 1, 10, 1, 1995, flags("Comedy", "Drama"), 21, 22, 27),
        (2, 1, 11, 0, 1990, flags("Action"), 21, 22, 27),
        (3, 2, 10, 1, 1995, flags("Comedy", "Drama"), 20, 23, 26),
        (4, 2, 12, 0, 1992.5, flags(), 20, 23, 26),
        (5, 3, 13, 0, 1980, flags("unknown"), 21, 24, 28),
    ]
    saved_encoder = load_encoder(Location(spark, output / "encoder"))
    assert saved_encoder == ENCODER.with_scaler(
        YEARS.mean(), pytest.approx(YEARS.std())
    )
    assert saved_encoder.feature_names[19:23] == [
        "unknown",
        "Gender_F",
        "Gender_M",
        "Age_7",
    ]
    assert read_rows(output / "malformed_dates") == [
        {"movie_id": 12, "release_date": "31-Feb-1990"}
    ]
    counts = {row["name"]: row["n_rows"] for row in read_rows(output / "counts")}
    assert counts == {
        "ratings": 7,
        "movies": 4,
        "users": 4,
        "features": 5,
        "engaged": 2,
        "not_engaged": 3,
    }


def test_feature_vectors_and_wide_matrix_match_reference(spark, awkward, output):
    reference = textbook.load_matrix(awkward)
    features.build_feature_table(spark, awkward, str(output))
    vector_rows = (
        features.read_feature_vectors(spark, str(output)).orderBy("line_no").collect()
    )
    np.testing.assert_array_equal(
        [row.features.toArray() for row in vector_rows], reference.features
    )

    wide_df = features.feature_matrix(spark, awkward)
    assert wide_df.dtypes[4:6] == [
        ("f000_releaseyear", "double"),
        ("f001_action", "bigint"),
    ]
    np.testing.assert_allclose(
        [row[4:] for row in collect_sorted_rows(wide_df)],
        reference.scaled_on(),
        atol=1e-12,
    )


def test_rating_threshold_determines_label(spark, tiny):
    assert collect_sorted_rows(profiling.class_balance(spark, tiny, threshold=3)) == [
        (0, 2, 2 / 7, 2),
        (1, 5, 5 / 7, 3),
    ]


def test_empty_feature_table_is_not_written(spark, tmp_path, output):
    undated_data_dir = write_tables(
        tmp_path / "data",
        ratings=[(1, 1, 1, 5, 0)],
        movies=[movie(1, "")],
        users=[(1,)],
    )
    assert features.build_feature_table(spark, undated_data_dir, str(output)).isEmpty()
    with pytest.raises(EmptyFeatureTableError):
        features.build_feature_table(
            spark, undated_data_dir, str(output), require_rows=True
        )
    assert not (output / "features").exists()


def test_strict_mode_rejects_malformed_dates_but_allows_missing_dates(
    spark, tiny, tmp_path
):
    with pytest.raises(MalformedInputError, match="31-Feb-1990"):
        features.movie_release_years(spark, tiny, strict=True)
    undated_data_dir = write_tables(tmp_path, movies=[movie(1, None), movie(2, "")])
    assert (
        features.movie_release_years(spark, undated_data_dir, strict=True).count() == 2
    )


def test_saved_dictionary_scaler_and_signature_can_be_reloaded(spark, tiny, output):
    for job in (
        features.category_dictionary,
        features.scale_release_year,
        features.feature_signature,
    ):
        job(spark, tiny, str(output))
    assert (
        Encoder.from_dictionary(spark.read.parquet(str(output / "category_dictionary")))
        == ENCODER
    )
    (scaler,) = read_rows(output / "year_scaler")
    assert (scaler["year_mean"], scaler["year_scale"]) == pytest.approx(
        (YEARS.mean(), YEARS.std())
    )
    assert (
        sorted(read_rows(output / "signature"), key=lambda row: row["feature_no"])
        == ENCODER.signature
    )


def test_zero_variance_years_use_unit_scale(spark, tmp_path):
    movies = [movie(1, "1-Jan-1999"), movie(2, None)]
    ratings = [(1, 1, 1, 5, 0), (2, 1, 2, 5, 0)]
    scaled_df = features.scale_release_year(
        spark, write_tables(tmp_path, ratings=ratings, movies=movies, users=[(1,)])
    )
    assert collect_sorted_rows(scaled_df) == [
        (1, 1999, 1999, 1, 0),
        (2, 1999, 1999, 1, 0),
    ]


def test_encoder_supports_more_than_64_genres(spark):
    encoder = Encoder(tuple(f"genre {i}" for i in range(1, 131)), ("F",), (), ())
    row = (
        ["genre 1", "genre 60", "genre 61", "genre 130", "unheard of"],
        "F",
        30,
        "nurse",
    )
    encoded_df = encoder.encode(
        spark.createDataFrame([row], ["genres", "gender", "age", "occupation"])
    )
    assert encoded_df.select(encoder.set_features()).first()[0] == [1, 60, 61, 130, 131]


@pytest.fixture(scope="module")
def many_occupations(tmp_path_factory) -> str:
    users = [
        (
            user_id,
            20 + user_id % 7,
            "FM"[user_id % 2],
            f"job {user_id}" if user_id else None,
            "1",
        )
        for user_id in range(5000)
    ]
    ratings = [
        (line_no, line_no * 37 % 5000, line_no % 3, 1 + line_no * line_no % 7 % 5, 0)
        for line_no in range(6000)
    ]
    movies = [
        movie(movie_id, f"1-Jan-199{movie_id}", GENRES[movie_id])
        for movie_id in range(3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("occupations"),
        ratings=ratings,
        movies=movies,
        users=users,
    )


@pytest.mark.parametrize(
    "name", ["feature_signature", "build_feature_table", "feature_engagement_rates"]
)
def test_high_cardinality_occupation_features_match_sql(spark, many_occupations, name):
    assert_matches_sql(
        getattr(features, name)(spark, many_occupations),
        many_occupations,
        JOB_SQL[name],
    )


def test_filter_active_users_is_idempotent(spark, small_data, output):
    active_users_df = profiling.filter_active_users(
        spark, small_data, str(output)
    ).filter("is_kept")
    assert collect_sorted_rows(
        profiling.filter_active_users(spark, str(output))
    ) == collect_sorted_rows(active_users_df)
    with pytest.raises(ValueError, match="must differ"):
        profiling.filter_active_users(spark, str(output), f"file:{output}/")
    active_user_ids = {row.user_id for row in active_users_df.collect()}
    expected = [
        row
        for row in read_rows(f"{small_data}/ratings.parquet")
        if row["user_id"] in active_user_ids
    ]
    assert sorted(read_rows(output / "ratings"), key=str) == sorted(expected, key=str)


def test_renumber_ids_preserves_joined_rows_and_writes_row_counts(spark, tiny, output):
    profiling.renumber_ids(spark, tiny, str(output))
    assert (output / "u.info").read_text() == "3 users\n4 items\n5 ratings\n"
    assert {
        row["original_id"]: row["movie_id"] for row in read_rows(output / "movies")
    } == {10: 1, 11: 2, 12: 3, 13: 4}
    before_df, after_df = (
        features.merge_ratings(spark, data_dir) for data_dir in (tiny, str(output))
    )
    assert collect_sorted_rows(
        after_df.drop("user_id", "movie_id")
    ) == collect_sorted_rows(before_df.drop("user_id", "movie_id"))
