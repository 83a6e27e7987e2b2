"""Tests for training outputs: the run log, model registry, saved and published models, and daily job state."""

import json
from datetime import date, datetime

import numpy as np
import pytest

from reelcast.config import ARTIFACTS, FOREST, LOGISTIC
from reelcast.errors import EmptyFeatureTableError
from reelcast.models import holdout
from reelcast.models.artifacts import load_model
from reelcast.plans import daily, run_log
from reelcast.plans.deployment import train_publish_and_serve
from reelcast.plans.features import build_feature_table
from reelcast.plans.publishing import publish_model_artifacts
from reelcast.plans.training import (
    run_named_experiments,
    train_both_models,
    train_logistic_regression,
    train_random_forest,
)
from reelcast.sources.manifests import MANIFEST
from reelcast.sources.schemas import FAILED, READY, RUN_STATUS
from reelcast.sources.storage import Location
from tests.support import (
    assert_same_rows,
    read_files,
    read_logged_runs,
    movie,
    read_json_rows,
    make_request_body,
    collect_sorted_rows,
    write_tables,
)

FAST_TRAINING_PARAMS = {FOREST: {"n_estimators": 4, "max_depth": 3}}


def read_registered_versions(output) -> list[tuple]:
    return sorted(
        (row["version_no"], row["run_id"])
        for row in read_json_rows(output / "model_versions.json")
    )


def read_version_statuses(output) -> dict[str, str]:
    return {
        row["run_id"]: row["status"]
        for row in read_json_rows(output / "model_versions.json")
    }


@pytest.mark.parametrize(
    ("job", "params"),
    [
        (train_logistic_regression, None),
        (train_random_forest, FAST_TRAINING_PARAMS[FOREST]),
    ],
)
def test_published_model_predictions_match_trained_model(
    spark, awkward, output, job, params
):
    expected_df = job(spark, awkward, str(output), params=params, target="published")
    assert set(read_files(output / "published")) == {*ARTIFACTS, MANIFEST}
    reloaded_model = load_model(Location(spark, output / "published"))
    actual_df = build_feature_table(spark, awkward).select(
        "line_no", reloaded_model.probability()
    )
    assert_same_rows(actual_df, expected_df.select("line_no", "probability"))

    republished_dir = (
        publish_model_artifacts(spark, str(output), str(output), target="dated")
        .first()
        .target_folder
    )
    assert read_files(output / "dated" / republished_dir) == read_files(
        output / "published"
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"model_types": ["Perceptron"]},
        {"params": {"Perceptron": {}}},
        {"params": {FOREST: {"depth": 3}}},
        {"params": {LOGISTIC: {"C": 0}}},
        {"test_size": 1.0},
        {"scale_on": "test"},
    ],
)
def test_invalid_settings_are_rejected_before_logging(spark, tiny, output, settings):
    with pytest.raises(ValueError):
        train_both_models(spark, tiny, str(output), **settings)
    assert not output.exists()


def test_run_on_empty_feature_table_is_marked_failed(spark, tmp_path, output):
    undated_movie_dir = write_tables(
        tmp_path / "data",
        ratings=[(1, 1, 1, 5, 0)],
        movies=[movie(1, None)],
        users=[(1,)],
    )
    with pytest.raises(EmptyFeatureTableError):
        train_both_models(spark, undated_movie_dir, str(output))
    assert [run["status"] for run in read_logged_runs(output)] == [RUN_STATUS["failed"]]
    assert read_registered_versions(output) == []


@pytest.fixture
def run_day(spark, awkward, output):
    def run(data_dir: str = awkward, **options):
        return daily.daily_training_run(
            spark,
            data_dir,
            str(output),
            params=FAST_TRAINING_PARAMS,
            retry_delay_seconds=0,
            **options,
        )

    return run


def inject_forest_publish_failure(monkeypatch, times: int) -> None:
    """Fail the first ``times`` attempts to publish the forest. It is already registered, so this is the worst case."""
    original_publish = holdout.publish_model
    failures = iter(range(1, times + 1))

    def flaky_publish(source: Location, target: Location) -> None:
        if FOREST.lower() in target.path and next(failures, None):
            raise OSError("the target is unreachable")
        original_publish(source, target)

    monkeypatch.setattr(holdout, "publish_model", flaky_publish)


def test_daily_run_records_best_model_and_is_idempotent(run_day, output):
    first_results = run_day().collect()
    (best_run,) = [row for row in first_results if row.is_best]
    assert best_run == max(
        first_results, key=lambda row: (row.f1_score, row.model_type == FOREST)
    )
    best_model_record = json.loads(
        (output / "daily/model-engagement/20241001/best_model.json").read_text()
    )
    assert best_model_record == {
        "best_model": best_run.model_type,
        "best_run_id": best_run.run_id,
        "best_f1_score": best_run.f1_score,
    }
    expected_paths = {
        f"{model_type.lower()}/20241001/{name}"
        for model_type in (LOGISTIC, FOREST)
        for name in (*ARTIFACTS, MANIFEST)
    }
    assert set(read_files(output / "published")) == expected_paths

    files_before_rerun = read_files(output)
    assert run_day("/no/such/folder").collect() == first_results
    assert read_files(output) == files_before_rerun

    run_day(run_date=date(2024, 10, 2))
    assert [version for version, _ in read_registered_versions(output)] == [1, 2, 3, 4]


def test_stage_is_retried_after_transient_failure(run_day, output, monkeypatch):
    inject_forest_publish_failure(monkeypatch, times=1)
    assert (
        len(collect_sorted_rows(run_day()))
        == len(read_registered_versions(output))
        == 2
    )
    assert [run["status"] for run in read_logged_runs(output)] == [
        RUN_STATUS["finished"]
    ] * 2


def test_failed_daily_run_skips_model_selection_and_resumes_without_duplicates(
    run_day, output, monkeypatch
):
    inject_forest_publish_failure(monkeypatch, times=2)
    with pytest.raises(OSError):
        run_day()
    runs = {run["params/model_type"]: run for run in read_logged_runs(output)}
    versions = read_registered_versions(output)
    assert runs[FOREST]["status"] == RUN_STATUS["failed"]
    assert not list(output.rglob("best_model.json"))
    assert read_version_statuses(output) == {
        runs[LOGISTIC]["run_id"]: READY,
        runs[FOREST]["run_id"]: FAILED,
    }

    run_day()
    assert runs[LOGISTIC] in read_logged_runs(output)
    assert [run["status"] for run in read_logged_runs(output)] == [
        RUN_STATUS["finished"]
    ] * 2
    assert read_registered_versions(output) == versions and set(
        read_version_statuses(output).values()
    ) == {READY}


def test_f1_tie_selects_random_forest(run_day, tmp_path):
    ratings = [(line_no, 1, 1, 5, 0) for line_no in range(50)]
    results_df = run_day(
        write_tables(
            tmp_path / "data",
            ratings=ratings,
            movies=[movie(1, "1-Jan-1999")],
            users=[(1,)],
        )
    )
    assert collect_sorted_rows(
        results_df.select("model_type", "f1_score", "is_best")
    ) == [(LOGISTIC, 1.0, False), (FOREST, 1.0, True)]


def write_two_user_dataset(data_dir) -> str:
    """Write a one-movie dataset with 50 ratings per user (5s and 4s), one request per user and one malformed request."""
    users = [(1, 25, "F", "nurse", "1"), (2, 40, "M", "cook", "1")]
    bodies = [
        make_request_body(),
        make_request_body(user_id=2, age=40, gender="M", occupation="cook"),
        "not JSON",
    ]
    return write_tables(
        data_dir,
        ratings=[
            (line_no, 1 + line_no % 2, 10, 5 - line_no % 2, 0) for line_no in range(100)
        ],
        movies=[movie(10, "1-Jan-1995", "Drama")],
        users=users,
        requests=[
            (request_id, datetime(2024, 5, 1), body)
            for request_id, body in enumerate(bodies)
        ],
    )


def test_named_experiments_have_separate_labels_versions_and_best_models(
    spark, tmp_path, output
):
    data_dir = write_two_user_dataset(tmp_path / "data")
    results_df = run_named_experiments(
        spark, data_dir, str(output), params=FAST_TRAINING_PARAMS
    )
    assert collect_sorted_rows(
        results_df.select(
            "experiment_name", "version_no", "threshold", "n_test", "n_test_engaged"
        )
    ) == [
        ("liked", 1, 4, 20, 20),
        ("liked", 2, 4, 20, 20),
        ("loved", 1, 5, 20, 10),
        ("loved", 2, 5, 20, 10),
    ]
    assert results_df.first().input_columns.endswith(
        "Gender_M|Age_25|Age_40|Occupation_cook|Occupation_nurse"
    )
    best_runs_df = run_log.best_model_per_day(spark, str(output)).select("best_run_id")
    assert set(
        collect_sorted_rows(results_df.filter("is_best").select("run_id"))
    ) <= set(collect_sorted_rows(best_runs_df))

    rerun_experiments = {"loved": {"threshold": 5, "model_name": "liked"}}
    run_named_experiments(
        spark,
        data_dir,
        str(output),
        experiments=rerun_experiments,
        params=FAST_TRAINING_PARAMS,
    )
    assert len({run["experiment_id"] for run in read_logged_runs(output)}) == 2
    latest_models_df = run_log.latest_model_info(spark, str(output)).select(
        "model_name", "version_no", "feature_count"
    )
    assert collect_sorted_rows(latest_models_df) == [("liked", 4, 26), ("loved", 2, 26)]


def test_published_forest_is_served_and_restart_skips_retraining(
    spark, tmp_path, output
):
    data_dir = write_two_user_dataset(tmp_path / "data")
    options = {
        "params": FAST_TRAINING_PARAMS[FOREST],
        "experiment": "loved",
        "threshold": 5,
    }
    predictions = collect_sorted_rows(
        train_random_forest(spark, data_dir, **options).select(
            "line_no", "probability", "prediction"
        )
    )
    for _ in range(2):
        responses = collect_sorted_rows(
            train_publish_and_serve(spark, data_dir, str(output), **options)
        )
        assert responses == [
            (request_id, 1 + request_id, 10, *predictions[request_id][1:], 1)
            for request_id in range(2)
        ]
    assert [response[4] for response in responses] == [1, 0]
    (run,) = read_logged_runs(output)
    assert run["params/threshold"] == "5" and read_version_statuses(output) == {
        run["run_id"]: READY
    }
    (experiment,) = read_json_rows(output / "experiment_names.json")
    assert experiment == {"experiment_id": run["experiment_id"], "name": "loved"}
