"""Test batch scoring outputs, error handling for missing or invalid models, and model promotion."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from reelcast.config import FOREST, LOGISTIC
from reelcast.errors import MalformedInputError, ModelNotFoundError
from reelcast.models import trees
from reelcast.plans import scoring
from reelcast.plans.deployment import promote_new_model
from reelcast.plans.scoring_sql import EVALUATE_STORED_MODELS, TOP_MOVIES_PER_USER
from reelcast.streaming.ratings import stream_feature_rows
from reelcast.streaming.scoring import score_requests_stream, score_stream_with_reload
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_logged_runs,
    movie,
    read_rows,
    make_request_body,
    collect_sorted_rows,
    make_stored_model,
    write_tables,
)

REQUESTS = [(1, datetime(2024, 5, 1), make_request_body())]


def test_each_request_is_scored_or_quarantined_exactly_once_after_rerun(
    spark, awkward, output
):
    statuses = dict(
        collect_sorted_rows(
            scoring.validate_requests(spark, awkward, str(output)).drop("bad_field")
        )
    )
    for _ in range(2):
        scoring.score_requests(spark, awkward, str(output), model_type=LOGISTIC)
    valid_requests, responses, quarantined_requests = (
        read_rows(output / name)
        for name in ("valid_requests", "responses", "quarantine")
    )

    assert sorted(
        row["request_id"] for row in responses + quarantined_requests
    ) == sorted(statuses)
    assert {row["request_id"] for row in responses} == {
        row["request_id"] for row in valid_requests
    }
    assert all(row["scored_at"] and row["model_version"] == 2**40 for row in responses)
    assert all(
        row["status"] == statuses[row["request_id"]] != "valid"
        for row in quarantined_requests
    )


@pytest.mark.parametrize("job", [scoring.score_requests, score_requests_stream])
def test_missing_model_or_unknown_type_raises_without_writing_output(
    spark, tmp_path, output, job
):
    data_dir = write_tables(
        tmp_path / "data", requests=REQUESTS, stored_models=[make_stored_model(1)]
    )
    with pytest.raises(ModelNotFoundError):
        job(spark, data_dir, str(output), model_type=FOREST)
    with pytest.raises(ValueError):
        job(spark, data_dir, str(output), model_type="Perceptron")
    assert not output.exists()


def test_rejects_model_dir_with_missing_artifacts(spark, awkward, tmp_path):
    with pytest.raises(ModelNotFoundError, match="scaler"):
        scoring.score_requests(spark, awkward, model_dir=str(tmp_path))


def make_split_node(feature: int, left: int, right: int) -> dict:
    return {
        "feature": feature,
        "threshold": 0.5,
        "left_node": left,
        "right_node": right,
    }


@pytest.mark.parametrize(
    "damage",
    [
        {"weights": [1.0]},
        {"model_type": FOREST},
        {
            "model_type": FOREST,
            "trees": [[make_split_node(1, 0, 1), {"leaf_share": 1.0}]],
        },
        {
            "model_type": FOREST,
            "trees": [
                [make_split_node(1, 1, 7), {"leaf_share": 1.0}, {"leaf_share": 0.0}]
            ],
        },
        {
            "model_type": FOREST,
            "trees": [
                [make_split_node(99, 1, 2), {"leaf_share": 1.0}, {"leaf_share": 0.0}]
            ],
        },
    ],
)
def test_rejects_malformed_model(spark, tmp_path, damage):
    model = make_stored_model(1) | damage
    data_dir = write_tables(tmp_path, requests=REQUESTS, stored_models=[model])
    with pytest.raises(MalformedInputError):
        scoring.score_requests(spark, data_dir, model_type=model["model_type"])


@pytest.mark.parametrize("n", [1, 64, 100])
def test_top_n_movies_match_sql(spark, awkward, n):
    query = TOP_MOVIES_PER_USER.replace("rank_no <= 10", f"rank_no <= {n}")
    assert_matches_sql(scoring.top_movies_per_user(spark, awkward, n=n), awkward, query)


def test_top_movies_skip_blocks_of_already_rated_movies(spark, tmp_path):
    rated_by_user = {
        1: [],
        2: range(130),
        3: [*range(0, 64, 2), *range(192, 260)],
        4: range(3, 400),
    }
    user_movie_pairs = [
        (user_id, movie_id)
        for user_id, movie_ids in rated_by_user.items()
        for movie_id in movie_ids
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (line_no, *pair, 5, 0) for line_no, pair in enumerate(user_movie_pairs * 2)
        ],
        movies=[movie(movie_id, "1-Jan-1990") for movie_id in range(400)],
        users=[(user_id,) for user_id in rated_by_user],
        stored_models=[make_stored_model(1)],
    )
    unrated_by_user = {
        user_id: sorted(set(range(400)) - set(movie_ids))[:200]
        for user_id, movie_ids in rated_by_user.items()
    }
    expected = [
        (user_id, rank, movie_id, 0.5)
        for user_id in rated_by_user
        for rank, movie_id in enumerate(unrated_by_user[user_id], 1)
    ]
    assert (
        collect_sorted_rows(scoring.top_movies_per_user(spark, data_dir, n=200))
        == expected
    )


def read_tables(data_dir: str, *table_names: str) -> dict[str, list]:
    return {name: read_rows(f"{data_dir}/{name}.parquet") for name in table_names}


@pytest.mark.parametrize(
    ("model_type", "params"),
    [(LOGISTIC, None), (FOREST, {"n_estimators": 5, "max_depth": 5})],
)
def test_better_model_is_promoted_only_once(
    spark, small_data, tmp_path, output, model_type, params
):
    data_dir = write_tables(
        tmp_path / "data",
        **read_tables(small_data, "ratings", "movies", "users", "requests"),
    )
    table_path = tmp_path / "data/stored_models"
    table_path.mkdir()
    pq.write_table(
        arrow_table("stored_models", [make_stored_model(6, intercept=-9)]),
        table_path / "first.parquet",
    )

    def run_promotion() -> list[tuple]:
        result_df = promote_new_model(
            spark,
            data_dir,
            str(output),
            model_type=model_type,
            params=params,
            target=str(table_path),
        )
        return collect_sorted_rows(
            result_df.select("role", "model_version", "is_winner")
        )

    assert run_promotion() == [("challenger", 7, True), ("live", 6, False)]
    live_scores_df = scoring.score_requests(spark, data_dir, model_type=model_type)
    artifact_scores_df = scoring.score_requests(
        spark, data_dir, model_dir=read_logged_runs(output)[0]["tags/model_folder"]
    )
    assert {row.model_version for row in live_scores_df.collect()} == {7}
    assert_same_rows(
        live_scores_df.drop("model_version"), artifact_scores_df.drop("model_version")
    )

    assert run_promotion() == [("challenger", 8, False), ("live", 7, True)]
    assert len(read_rows(table_path)) == 2


def test_promotion_rerun_with_default_target_stores_one_model_without_null_categories(
    spark, tmp_path, output
):
    tables = {
        "ratings": [
            (line_no, line_no % 2, 1, 5 if line_no % 2 else 1, 0)
            for line_no in range(40)
        ],
        "movies": [movie(1, "1-Jan-1990")],
        "users": [(0,), (1, 30, "F", "nurse", "1")],
    }
    data_dir = write_tables(
        tmp_path / "data", stored_models=[make_stored_model(5, intercept=-9)], **tables
    )
    for expected_role in ("challenger", "live"):
        winner_df = promote_new_model(spark, data_dir, str(output)).filter("is_winner")
        assert collect_sorted_rows(
            winner_df.select("role", "model_version", "f1_score")
        ) == [(expected_role, 6, 1.0)]
    (stored_model,) = read_rows(output / "stored_models")
    assert (
        stored_model["genders"],
        stored_model["ages"],
        stored_model["occupations"],
    ) == (["F"], [30], ["nurse"])
    encoded_df = stream_feature_rows(
        spark,
        write_tables(tmp_path / "promoted", stored_models=[stored_model], **tables),
    )
    assert collect_sorted_rows(encoded_df.select("gender_feature").distinct()) == [
        (None,),
        (20,),
    ]


def test_many_stored_models_are_scored_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trees, "MAX_FOREST_NODES", 400)
    start = datetime(2024, 1, 1)

    def make_forest_model(version: int) -> dict:
        leaf_node = {"leaf_share": float(version == 700)}
        return make_stored_model(version, start + timedelta(hours=version)) | {
            "model_type": FOREST,
            "trees": [[leaf_node]],
        }

    request_time = start + timedelta(hours=700)
    data_dir = write_tables(
        tmp_path,
        stored_models=list(map(make_forest_model, range(1001))),
        requests=[
            (hour, start + timedelta(hours=hour), make_request_body())
            for hour in range(1001)
        ],
        ratings=[
            (1, 1, 10, 5, int((request_time - datetime(1970, 1, 1)).total_seconds()))
        ],
        movies=[movie(10, "1-Jan-1990")],
        users=[(1,)],
    )
    assert collect_sorted_rows(
        scoring.score_requests(spark, data_dir).select("model_version").distinct()
    ) == [(1000,)]
    metrics_df = scoring.evaluate_stored_models(spark, data_dir).select(
        "model_version", "accuracy", "is_best"
    )
    assert collect_sorted_rows(metrics_df) == [
        (version, version == 700, version == 700) for version in range(1001)
    ]
    served_accuracy_df = scoring.served_prediction_accuracy(spark, data_dir).select(
        "model_version", "n_requests", "n_correct"
    )
    assert collect_sorted_rows(served_accuracy_df) == [
        (version, 1, version == 700) for version in range(1001)
    ]
    predictions_df = score_stream_with_reload(spark, data_dir).select(
        "request_id", "model_version", "engagement_prediction"
    )
    assert collect_sorted_rows(predictions_df) == [
        (version, version, version == 700) for version in range(1001)
    ]
