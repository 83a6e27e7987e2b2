"""Tests for streaming jobs with out-of-order input, small micro-batches, failures and restarts."""

import json
import random
import re
import shutil
import time
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelcast.config import LOGISTIC
from reelcast.frames import cached
from reelcast.jobs import JOBS
from reelcast.models.artifacts import serialize_model, save_artifacts
from reelcast.models.encoder import Encoder
from reelcast.models.model import LogisticModel
from reelcast.operators.requests import validate
from reelcast.plans.ingest_sql import (
    LIST_BAD_LINES,
    READ_MOVIE_FILES,
    READ_RATING_FILES,
    READ_USER_FILES,
)
from reelcast.plans.scoring_sql import VALIDATE_REQUESTS
from reelcast.sources import commit_table
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.storage import Location
from reelcast.streaming.ratings import stream_user_holdout
from reelcast.streaming.requests import stream_request_outcomes
from reelcast.streaming.runner import TriggerConfig
from reelcast.streaming.scoring import score_requests_stream, score_stream_with_reload
from tests.support import (
    JOB_SQL,
    arrow_table,
    assert_matches_sql,
    read_rows,
    make_request_body,
    collect_sorted_rows,
    run_sql,
    make_stored_model,
)

REJECTED = f"FROM ({VALIDATE_REQUESTS}) WHERE status != 'valid'"

# Streaming source tables for each job.
STREAMING_INPUTS = {
    "stream_load_deliveries": ["dataset_files"],
    "stream_feature_rows": ["ratings"],
    "stream_daily_class_balance": ["ratings"],
    "stream_user_holdout": ["ratings"],
    "stream_weighted_metrics": ["holdout_predictions"],
    "score_requests_stream": ["requests"],
    "score_stream_with_reload": ["requests"],
    "stream_request_counts": ["requests"],
    "stream_request_outcomes": ["requests", "ratings"],
}

# Side output tables for each job, mapped to SQL queries that return the expected number of rows.
SIDE_TABLES = {
    "stream_load_deliveries": {
        "ratings": READ_RATING_FILES,
        "movies": READ_MOVIE_FILES,
        "users": READ_USER_FILES,
        "quarantine": LIST_BAD_LINES,
    },
    "score_requests_stream": {"quarantine": REJECTED},
    "score_stream_with_reload": {"quarantine": REJECTED},
}


def append_file_atomically(rows: pa.Table, table_dir: Path) -> None:
    """Append a Parquet file to a table with an atomic rename, as an upstream producer should."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def read_committed_rows(table_dir: Path) -> list[dict]:
    return [
        row
        for marker in table_dir.glob("commit-*/*/_SUCCESS")
        for row in read_rows(marker.parent)
    ]


def crash_after_commits(patch: pytest.MonkeyPatch, n_commits: int) -> None:
    """Fail after ``n_commits`` commits, leaving committed output that is not recorded in the stream's checkpoint."""
    original_commit = CommitTable.commit
    countdown = iter(range(n_commits, 0, -1))

    def failing_commit(*args) -> None:
        remaining = next(countdown, 0)
        if remaining:
            original_commit(*args)
        if remaining <= 1:
            raise OSError("the cluster went away")

    patch.setattr(CommitTable, "commit", failing_commit)


@pytest.mark.parametrize("name", STREAMING_INPUTS)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward, tmp_path, output, monkeypatch, name
):
    monkeypatch.setattr(commit_table, "SNAPSHOT_INTERVAL", 2)
    data_dir = tmp_path / "data"
    source_tables = [f"{table}.parquet" for table in STREAMING_INPUTS[name]]
    shutil.copytree(awkward, data_dir, ignore=shutil.ignore_patterns(*source_tables))

    def append_batch(batch_index: int) -> None:
        for table in source_tables:
            rows = pq.read_table(f"{awkward}/{table}")
            append_file_atomically(
                rows.take(
                    random.Random(0).sample(range(len(rows)), len(rows))[batch_index::3]
                ),
                data_dir / table,
            )

    def run_job():
        return JOBS[name](
            spark, str(data_dir), str(output), pace=TriggerConfig(files_per_batch=1)
        )

    append_batch(0)
    run_job()
    append_batch(1)
    append_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        crash_after_commits(patch, len(source_tables))
        run_job()

    assert_matches_sql(run_job(), awkward, JOB_SQL[name])
    for table, statement in SIDE_TABLES.get(name, {}).items():
        assert len(read_committed_rows(output / table)) == len(
            run_sql(awkward, statement)
        )


def wait_for_responses(
    stream_future: Future, output: Path, expected_count: int
) -> None:
    deadline = time.monotonic() + 120
    while len(read_committed_rows(output / "responses")) < expected_count:
        assert time.monotonic() < deadline and not stream_future.done()
        time.sleep(0.2)


def test_running_stream_loads_new_model_version(spark, tmp_path, output):
    def store_model(version: int, day: int, intercept: float) -> None:
        model = make_stored_model(version, datetime(2024, 5, day), intercept)
        append_file_atomically(
            arrow_table("stored_models", [model]), tmp_path / "stored_models"
        )

    def send_requests(*days: int) -> None:
        requests = [(day, datetime(2024, 5, day), make_request_body()) for day in days]
        append_file_atomically(arrow_table("requests", requests), tmp_path / "requests")

    store_model(1, day=2, intercept=-1)
    send_requests(1, 3)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            score_stream_with_reload,
            spark,
            str(tmp_path),
            str(output),
            pace=TriggerConfig(poll_seconds=0.2),
        )
        try:
            wait_for_responses(stream_future, output, 2)
            store_model(2, day=10, intercept=1)
            send_requests(10, 9, 3)
            wait_for_responses(stream_future, output, 4)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()

    responses = collect_sorted_rows(
        stream_future.result().drop("engagement_probability")
    )
    assert responses == [
        (1, "no_model", None, None),
        (3, "ok", 1, 0),
        (9, "ok", 1, 0),
        (10, "ok", 2, 1),
    ]
    assert json.loads((output / "live_model.json").read_text()) == {
        "status": "loaded",
        "model_version": 2,
        "model_type": "LogisticRegression",
        "feature_count": 5,
        "loaded_at": "2024-05-10T00:00:00",
    }


def test_running_stream_loads_published_model_only_when_artifacts_are_complete(
    spark, tmp_path, output
):
    model_dir = Location(spark, tmp_path / "published")
    low_score_artifacts, high_score_artifacts = (
        serialize_model(LogisticModel(Encoder((), (), (), ()), intercept, [0.0]))
        for intercept in (-1, 1)
    )

    def send_request(request_id: int) -> None:
        append_file_atomically(
            arrow_table(
                "requests", [(request_id, datetime(2024, 5, 1), make_request_body())]
            ),
            tmp_path / "requests",
        )

    save_artifacts(low_score_artifacts, model_dir, "first", 1)
    send_request(1)
    with ThreadPoolExecutor(1) as pool:
        options = {"model_dir": model_dir.path, "pace": TriggerConfig(poll_seconds=0.2)}
        stream_future = pool.submit(
            score_requests_stream, spark, str(tmp_path), str(output), **options
        )
        try:
            for version, artifacts in enumerate(
                ({"model": high_score_artifacts["model"]}, high_score_artifacts), 2
            ):
                wait_for_responses(stream_future, output, version - 1)
                save_artifacts(artifacts, model_dir, "later", version)
                send_request(version)
            wait_for_responses(stream_future, output, 3)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    responses_df = stream_future.result().select(
        "request_id", "model_version", "engagement_prediction"
    )
    assert collect_sorted_rows(responses_df) == [(1, 1, 0), (2, 1, 0), (3, 3, 1)]


def write_edge_case_requests(data_dir: Path) -> None:
    """Write a stored model and two copies of four synthetic requests, of which only the first is valid."""
    bodies = [make_request_body(), make_request_body(age="old"), "", None]
    requests = [
        (request_id, datetime(2024, 5, 1), body)
        for request_id, body in enumerate(bodies, 1)
    ]
    append_file_atomically(arrow_table("requests", requests * 2), data_dir / "requests")
    append_file_atomically(
        arrow_table("stored_models", [make_stored_model(1)]), data_dir / "stored_models"
    )


def test_scoring_batch_is_validated_on_first_write_and_cached_without_valid_bodies(
    spark, tmp_path, monkeypatch
):
    n_validated = spark.sparkContext.accumulator(0)
    count_calls = []
    cached_bodies = []

    def count_rows(batches):
        for batch in batches:
            n_validated.add(len(batch))
            yield batch

    def validate_spy(requests_df):
        return validate(requests_df.mapInArrow(count_rows, requests_df.schema))

    @contextmanager
    def cached_spy(*args, **kwargs):
        with cached(*args, **kwargs) as df:
            yield df
            cached_bodies.extend(
                collect_sorted_rows(df.filter("is_valid").select("body"))
            )

    monkeypatch.setattr("reelcast.streaming.scoring.validate", validate_spy)
    monkeypatch.setattr("reelcast.streaming.scoring.cached", cached_spy)
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df)
    )
    write_edge_case_requests(tmp_path)
    score_requests_stream(spark, str(tmp_path), model_type=LOGISTIC)
    assert (n_validated.value, len(count_calls), cached_bodies) == (4, 0, [(None,)])


def test_rejected_requests_are_quarantined_once_including_empty_and_null_bodies(
    spark, tmp_path, output
):
    def run_scoring() -> list[tuple]:
        responses_df = score_requests_stream(
            spark, str(tmp_path), str(output), model_type=LOGISTIC
        )
        return collect_sorted_rows(
            responses_df.select("request_id", "engagement_probability")
        )

    write_edge_case_requests(tmp_path)
    assert run_scoring() == [(1, 0.5)]
    append_file_atomically(arrow_table("requests", []), tmp_path / "requests")
    assert run_scoring() == [(1, 0.5)]
    assert collect_sorted_rows(
        CommitTable.open(spark, str(output / "quarantine")).read().drop("received_at")
    ) == [
        (2, make_request_body(age="old"), "wrong_type", "age"),
        (3, "", "not_an_object", None),
        (4, None, "not_an_object", None),
    ]


def damage(files: list[Path]) -> None:
    """Corrupt the given files so that any batch that reads one fails."""
    assert files
    for file in files:
        file.write_bytes(b"damaged for the test")


def test_outcomes_batch_reads_only_same_and_adjacent_week_partitions(
    spark, tmp_path, output
):
    def run_batch(request_weeks: list[int], rating_weeks: list[int]) -> list[tuple]:
        requests = [
            (week, datetime(1970, 1, 2) + timedelta(weeks=week), make_request_body())
            for week in request_weeks
        ]
        append_file_atomically(arrow_table("requests", requests), tmp_path / "requests")
        append_file_atomically(
            arrow_table(
                "ratings", [(week, 1, 10, 5, week * 604_800) for week in rating_weeks]
            ),
            tmp_path / "ratings",
        )
        return collect_sorted_rows(
            stream_request_outcomes(spark, str(tmp_path), str(output)).select(
                "request_id", "line_no"
            )
        )

    assert (
        run_batch(
            request_weeks=list(range(0, 40, 4)), rating_weeks=list(range(3, 40, 4))
        )
        == []
    )
    required_partitions = {f"week={week}" for week in (2, 3, 36, 37)}
    damage(
        [
            file
            for file in output.glob("seen_*/*/*.parquet")
            if file.parent.name not in required_partitions
        ]
    )
    assert run_batch(request_weeks=[2], rating_weeks=[37]) == [(2, 3), (36, 37)]


@pytest.mark.usefixtures("no_broadcast")
def test_outcomes_batch_does_not_scan_ratings_for_weeks_or_skewed_keys(
    spark, tmp_path, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    append_file_atomically(
        arrow_table("requests", [(1, datetime(1970, 1, 1), make_request_body())]),
        tmp_path / "requests",
    )
    append_file_atomically(
        arrow_table("ratings", [(7, 1, 10, 5, 60)]), tmp_path / "ratings"
    )
    assert collect_sorted_rows(stream_request_outcomes(spark, str(tmp_path))) == [
        (1, 1, 10, 7, 60, 1)
    ]
    assert not [
        plan for plan in plans if re.search("FileScan.*rated_at|collect_set", plan)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_outcomes_handle_empty_and_one_sided_batches_with_nulls_and_duplicates(
    spark, tmp_path, output
):
    def run_batch(requests: list[tuple], ratings: list[tuple]) -> list[tuple]:
        append_file_atomically(
            arrow_table("requests", requests * 2), tmp_path / "requests"
        )
        append_file_atomically(
            arrow_table("ratings", ratings * 2), tmp_path / "ratings"
        )
        return collect_sorted_rows(
            stream_request_outcomes(spark, str(tmp_path), str(output))
        )

    received_at = datetime(1970, 1, 1)
    assert run_batch([], []) == []
    assert (
        run_batch(
            [],
            [
                (1, 1, 10, None, 90),
                (2, None, 10, 5, 1),
                (3, 1, None, 5, 1),
                (4, 1, 10, 5, None),
            ],
        )
        == []
    )
    assert run_batch(
        [
            (1, received_at, make_request_body()),
            (2, None, make_request_body()),
            (3, received_at, None),
        ],
        [],
    ) == [(1, 1, 10, 1, 90, 0)]
    assert run_batch([], [(5, 1, 10, 4, 30)]) == [(1, 1, 10, 5, 30, 1)]


def test_ratings_batch_reads_only_affected_user_buckets(spark, tmp_path, output):
    append_file_atomically(
        arrow_table(
            "ratings", [(100 + user_id, user_id, 1, 5, 0) for user_id in range(20)]
        ),
        tmp_path / "ratings",
    )
    stream_user_holdout(spark, str(tmp_path), str(output))
    damage(
        [
            file
            for file in output.rglob("*.parquet")
            if all(row["user_id"] != 7 for row in read_rows(file))
        ]
    )
    append_file_atomically(
        arrow_table("ratings", [(1, 7, 2, 5, 0)]), tmp_path / "ratings"
    )
    stream_user_holdout(spark, str(tmp_path), str(output))
    changes = read_rows(max(output.glob("user_test_sets/commit-*")))
    assert sorted((row["user_index"], row["line_no"]) for row in changes) == [
        (1, 1),
        (2, 107),
    ]
