"""Tests for the outputs and idempotency of the load, merge, publish and run-log jobs.

All delivered files are synthetic.
"""

import json
from collections import Counter, defaultdict

import pytest

from reelcast.errors import (
    IncompletePublishError,
    MissingInputError,
    ModelNotFoundError,
)
from reelcast.models.artifacts import load_model, serialize_model
from reelcast.models.encoder import Encoder
from reelcast.models.model import LogisticModel
from reelcast.plans import audits, ingest, publishing, run_log
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.file_sink import encode_path
from reelcast.sources.layouts import STANDARD_FILES, TABLE_FILES
from reelcast.sources.manifests import MANIFEST
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_table
from tests.support import (
    make_delivery_row,
    read_files,
    nulls_first,
    read_rows,
    collect_sorted_rows,
    to_tsv_line,
    read_text_lines,
    write_tables,
)


def read_latest_commit(table_path) -> list[dict]:
    return read_rows(max(table_path.glob("commit-*")))


def test_load_dataset_is_idempotent(spark, awkward, output):
    ingest.load_dataset(spark, awkward, str(output))
    report_rows = ingest.load_dataset(spark, awkward, str(output)).collect()
    for table, file_name in TABLE_FILES.items():
        expected = Counter(
            {
                row.delivery_id: row.good_lines
                for row in report_rows
                if row.file_name == file_name
            }
        )
        assert (
            Counter(row["delivery_id"] for row in read_rows(output / table)) == expected
        )
    quarantine_counts = Counter(
        (row["delivery_id"], row["file_name"])
        for row in read_rows(output / "quarantine")
    )
    assert quarantine_counts == Counter(
        {(row.delivery_id, row.file_name): row.bad_lines for row in report_rows}
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_delivery_merge_is_order_independent_and_idempotent(
    spark, tmp_path, output, order
):
    deliveries = [
        [
            make_delivery_row(
                5, "u.data", "1\t1\t2\t300\n1\t2\t2\t50\n\t3\t1\t1\nbroken"
            ),
            make_delivery_row(5, "u.user", "1|31|F||", 9),
        ],
        [
            make_delivery_row(6, "u.data", "1\t1\t3\t200\n2\t2\t\t"),
            make_delivery_row(6, "u.user", "1|99|M||\n2|40|M|cook|1", 2),
        ],
    ]
    tables = {
        "ratings": [(1, 1, 1, 5, 100), (2, 1, 2, 5, 100), (3, 1, None, 4, 7)],
        "users": [(1, 30, "F", "x", "1")],
    }
    for run_idx, delivery_idx in enumerate(order):
        data_dir = write_tables(
            tmp_path / f"data-{delivery_idx}",
            dataset_files=deliveries[delivery_idx],
            **tables,
        )
        ratings_df = ingest.merge_delivered_ratings(spark, data_dir, str(output))
        users_df = ingest.upsert_delivered_users(spark, data_dir, str(output))
        quarantined_rows = collect_sorted_rows(
            CommitTable.open(spark, str(output / "quarantine"))
            .read()
            .select("raw_line", "reason")
        )
        invalid_delivery_rows = [
            ("\t3\t1\t1", "missing_id"),
            ("broken", "field_count"),
        ] * (0 in order[: run_idx + 1])
        assert quarantined_rows == sorted(
            [("1\t\t4\t7", "missing_id"), *invalid_delivery_rows]
        )

    assert collect_sorted_rows(ratings_df) == [
        (1, 1, 2, 300, 5),
        (1, 2, 5, 100, None),
        (2, 2, None, None, 6),
    ]
    assert collect_sorted_rows(users_df) == [
        (1, 31, "F", None, None, "updated"),
        (2, 40, "M", "cook", "1", "inserted"),
    ]
    assert (
        read_latest_commit(output / "merged_ratings")
        == read_latest_commit(output / "merged_users")
        == []
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_base_sets_are_sorted_across_part_files_and_overwrite_previous_output(
    spark, small_data, awkward, output
):
    audits.derive_base_sets(spark, small_data, str(output))
    base_rows = collect_sorted_rows(
        audits.derive_base_sets(spark, awkward, str(output))
    )
    expected = defaultdict(list)
    for delivery_id, folder, split, *fields in sorted(base_rows, key=nulls_first):
        expected[
            output / "base_sets" / encode_path(f"{delivery_id}/{folder}/{split}.base")
        ].append(to_tsv_line(*fields))
    lines_by_folder = {
        folder: read_text_lines(folder) for folder in output.rglob("*.base")
    }
    assert {
        folder: lines for folder, lines in lines_by_folder.items() if lines
    } == expected
    assert [] in lines_by_folder.values()
    assert any(len(list(folder.iterdir())) > 1 for folder in lines_by_folder)


def test_publish_dataset_copies_exact_bytes_and_overwrites_stale_files(
    spark, awkward, output
):
    published_rows = (
        publishing.publish_dataset(spark, awkward, str(output))
        .filter("status = 'published'")
        .collect()
    )
    written_files = read_files(output / "data")
    data_files = {
        path: content
        for path, content in written_files.items()
        if not path.endswith(MANIFEST)
    }
    source_files = {
        (row["delivery_id"], row["file_bytes"])
        for row in read_rows(f"{awkward}/dataset_files.parquet")
    }
    assert {f"data/{path}" for path in data_files} == {
        row.target_path for row in published_rows
    }
    assert all(
        (int(path.split("/")[0]), content) in source_files
        for path, content in data_files.items()
    )

    (output / published_rows[0].target_path).write_bytes(b"stale")
    with pytest.raises(IncompletePublishError):
        publishing.publish_dataset(spark, awkward, str(output), require_complete=True)
    assert read_files(output / "data") == written_files and not list(
        output.glob("_drafts*")
    )
    assert {row["status"] for row in read_rows(output / "warnings")} == {
        "missing",
        "not_loadable",
    }


def test_complete_dataset_passes_completeness_check(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "data",
        dataset_files=[make_delivery_row(1, name, "") for name in STANDARD_FILES],
    )
    report_df = publishing.publish_dataset(
        spark, data_dir, str(output), require_complete=True
    )
    assert {row.is_complete for row in report_df.collect()} == {True}


def test_publishes_artifacts_unchanged_and_warns_when_missing(
    spark, awkward, output, caplog
):
    report_rows = collect_sorted_rows(
        publishing.publish_model_artifacts(spark, awkward, str(output), target=None)
    )
    assert not output.exists()

    file_contents = {
        (row["run_id"], row["file_path"]): row["file_text"]
        for row in read_rows(f"{awkward}/run_files.parquet")
    }
    expected = {
        encode_path(f"{folder}/{artifact}"): file_contents[
            run_id, f"artifacts/{artifact}"
        ].encode()
        for folder, artifact, run_id, is_published, _ in report_rows
        if is_published
    }
    for _ in range(2):
        assert (
            collect_sorted_rows(
                publishing.publish_model_artifacts(spark, awkward, str(output))
            )
            == report_rows
        )
        written_files = read_files(output / "published")
        assert {
            path: content
            for path, content in written_files.items()
            if not path.endswith(MANIFEST)
        } == expected
    assert len(read_rows(output / "warnings")) == len(report_rows) - len(expected)
    assert "multilabel_binarizer was not published" in caplog.text


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (run_log.build_run_table, "run_table"),
        (run_log.best_model_per_day, "best_models"),
        (run_log.append_run_metrics, "metric_log"),
    ],
)
def test_run_log_jobs_are_idempotent(spark, awkward, output, job, table):
    first_run_rows = collect_sorted_rows(job(spark, awkward, str(output)))
    assert collect_sorted_rows(job(spark, awkward, str(output))) == first_run_rows
    assert read_latest_commit(output / table) == []


def test_appended_metrics_become_latest_logged_values(spark, awkward, output):
    appended_rows = run_log.append_run_metrics(spark, awkward, str(output)).collect()
    log_rows = (
        CommitTable.open(spark, str(output / "metric_log"))
        .read()
        .orderBy("step")
        .collect()
    )
    latest_values = {
        (point.run_id, point.metric): point.metric_value for point in log_rows
    }
    assert appended_rows and all(
        latest_values[row.run_id, row.metric] == row.metric_value
        for row in appended_rows
    )
    assert len(log_rows) == len(appended_rows) + sum(
        row.n_points for row in run_log.read_run_metrics(spark, awkward).collect()
    )


def finished(run_id: str, end_time: int) -> tuple:
    return run_id, 1, None, "engagement", 3, 0, end_time, "active"


def test_later_run_with_higher_score_replaces_daily_best_model(spark, tmp_path, output):
    runs, files = [], []
    for run_id, f1_score in (("first", 0.5), ("second", 0.7)):
        runs += [finished(run_id, 1)]
        files += [
            (run_id, "params/model_type", "LogisticRegression"),
            (run_id, "metrics/f1_score", f"1 {f1_score} 0"),
        ]
        data_dir = write_tables(tmp_path / run_id, runs=runs, run_files=files)
        best_models_df = run_log.best_model_per_day(spark, data_dir, str(output))
        assert [row.best_run_id for row in best_models_df.collect()] == [run_id]


def test_late_arriving_run_does_not_renumber_existing_versions(spark, tmp_path, output):
    def register(folder: str, *runs: tuple) -> list[tuple]:
        existing_versions = [("engagement", 4, "old", 0, "FAILED_REGISTRATION")]
        data_dir = write_tables(
            tmp_path / folder, runs=list(runs), model_versions=existing_versions
        )
        versions_df = run_log.register_model_versions(spark, data_dir, str(output))
        return collect_sorted_rows(versions_df.select("version_no", "run_id", "is_new"))

    assert register("monday", finished("old", 1), finished("b", 20)) == [
        (4, "old", False),
        (5, "b", True),
    ]
    assert register("again", finished("old", 1), finished("b", 20)) == [
        (4, "old", False),
        (5, "b", False),
    ]
    assert register("tuesday", finished("a", 10), finished("b", 20))[1:] == [
        (5, "b", False),
        (6, "a", True),
    ]


def test_new_model_version_uses_logged_run_signature(spark, tmp_path, output):
    files = [
        (
            "a",
            "artifacts/signature",
            '{"inputs": [{"feature_name": "x"}, {"feature_name": "y"}]}',
        )
    ]
    files += [("b", "artifacts/signature", "not JSON")]
    runs = [finished("a", 1), finished("b", 2)]
    data_dir = write_tables(
        tmp_path / "data", runs=runs, run_files=files, model_versions=[]
    )
    run_log.register_model_versions(spark, data_dir, str(output))
    registry_df = CommitTable.open(spark, str(output / "registry")).read()
    assert collect_sorted_rows(registry_df.select("version_no", "input_columns")) == [
        (1, ["x", "y"]),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (run_log.build_run_table, "run_table"),
        (run_log.best_model_per_day, "best_models"),
    ],
)
def test_soft_deleted_run_is_removed_from_table_until_restored(
    spark, tmp_path, output, job, table
):
    logged_files = ("params/model_type", "LogisticRegression"), (
        "metrics/f1_score",
        "1 0.5 0",
    )
    files = [(run_id, *file) for run_id in "ab" for file in logged_files]
    for step, (stage, n_rows) in enumerate(
        [("active", 2), ("deleted", 1), ("active", 2)]
    ):
        runs = [finished("a", 1), ("b", 2, None, "engagement", 3, 0, 1, stage)]
        data_dir = write_tables(tmp_path / str(step), runs=runs, run_files=files)
        recomputed_rows = collect_sorted_rows(job(spark, data_dir))
        assert (
            len(recomputed_rows) == n_rows
            and collect_sorted_rows(job(spark, data_dir, str(output)))
            == recomputed_rows
        )
        assert (
            collect_sorted_rows(CommitTable.open(spark, str(output / table)).read())
            == recomputed_rows
        )


def test_load_model_rejects_mixed_or_incomplete_artifacts(spark, tmp_path, output):
    artifacts = serialize_model(LogisticModel(Encoder((), (), (), ()), 0.5, [0.0]))
    model_dir = output / "published/models/engagement/logisticregression/19700101"

    def publish(run_id: str, artifact_names: list[str]) -> None:
        files = [
            (run_id, f"artifacts/{name}", artifacts[name]) for name in artifact_names
        ]
        files += [(run_id, "params/model_type", "LogisticRegression")]
        data_dir = write_tables(
            tmp_path / run_id, runs=[finished(run_id, 1)], run_files=files
        )
        publishing.publish_model_artifacts(spark, data_dir, str(output))

    publish("a", list(artifacts))
    assert load_model(Location(spark, model_dir)).intercept == 0.5
    (model_dir / "scaler").write_text('{"year_mean": 1, "year_scale": 2}')
    with pytest.raises(ModelNotFoundError, match="mixes artifacts: scaler"):
        load_model(Location(spark, model_dir))
    publish("b", ["model"])
    with pytest.raises(
        ModelNotFoundError, match="lacks scaler, multilabel_binarizer, ohe_user"
    ):
        load_model(Location(spark, model_dir))


def test_files_removed_from_delivery_are_not_read_after_republish(
    spark, tmp_path, output
):
    def publish(*file_names: str) -> list[str]:
        data_dir = write_tables(
            tmp_path / str(len(file_names)),
            dataset_files=[make_delivery_row(1, name, "") for name in file_names],
        )
        publishing.publish_dataset(spark, data_dir, str(output))
        return list(json.loads((output / "data/1" / MANIFEST).read_text())["sha256"])

    assert publish(*STANDARD_FILES) == sorted(STANDARD_FILES)
    assert publish(*TABLE_FILES.values()) == ["u.data", "u.item", "u.user"]
    assert read_table(spark, str(output / "data/1"), "users").isEmpty()
    assert publish("u.data") == []
    with pytest.raises(MissingInputError):
        read_table(spark, str(output / "data/1"), "users")
