"""Test reading raw files as tables and the write guarantees of the sinks. All file contents are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import length

from reelcast.config import LOGISTIC
from reelcast.errors import (
    UnmanagedOutputError,
    IncompletePublishError,
    MalformedInputError,
    MissingInputError,
    ReelcastError,
)
from reelcast.frames import create_small_dataframe
from reelcast.plans import features, run_log
from reelcast.plans.training import train_both_models
from reelcast.sources import commit_table
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.file_sink import encode_path, verify_files, write_files
from reelcast.sources.scratch import shared_folder, stage, workspace
from reelcast.sources.sinks import save_table
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_table
from tests.support import read_files, read_rows, collect_sorted_rows, to_tsv_line


def write_tree(root: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode("latin-1"))
    return str(root)


def to_delimited_files(data_dir: str, folder: str) -> dict[str, str]:
    def read_as_tsv(table: str, skip_columns: int = 0) -> str:
        rows = read_rows(f"{data_dir}/{table}.parquet")
        return "".join(
            to_tsv_line(*list(row.values())[skip_columns:]) + "\r\n" for row in rows
        )

    return {
        f"{folder}/u.data": read_as_tsv("ratings", skip_columns=1),
        f"{folder}/u.item": read_as_tsv("movies").replace("\t", "|"),
        f"{folder}/u.user": "1|99|X|replaced by the next line|0\n"
        + read_as_tsv("users").replace("\t", "|"),
    }


@pytest.mark.parametrize("folder", [".", "dataset", "dataset/dataset"])
def test_merge_from_delimited_files_matches_parquet(spark, tiny, tmp_path, folder):
    data_dir = write_tree(tmp_path, to_delimited_files(tiny, folder))
    assert collect_sorted_rows(
        features.merge_ratings(spark, data_dir)
    ) == collect_sorted_rows(features.merge_ratings(spark, tiny))


def test_training_from_delimited_files_matches_parquet(spark, tiny, tmp_path):
    data_dirs = write_tree(tmp_path, to_delimited_files(tiny, ".")), tiny
    delimited_result_df, parquet_result_df = (
        train_both_models(spark, data_dir, model_types=[LOGISTIC])
        for data_dir in data_dirs
    )
    assert collect_sorted_rows(delimited_result_df) == collect_sorted_rows(
        parquet_result_df
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    text = "\n".join(
        "" if line_no % 7 == 0 else to_tsv_line(line_no, 1, 5, None)
        for line_no in range(1, 3000)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        ratings_df = read_table(
            spark, write_tree(tmp_path, {"u.data": text}), "ratings"
        ).select("line_no", "user_id")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(ratings_df) == [
        (line_no, line_no) for line_no in range(1, 3000) if line_no % 7
    ]


def test_errors_identify_missing_or_malformed_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="u.data"):
        read_table(spark, str(tmp_path), "ratings")
    with pytest.raises(MissingInputError, match="requests"):
        read_table(spark, str(tmp_path), "requests")
    data_dir = write_tree(tmp_path, {"u.data": "1\t2\t3\t4\n1\t2\tfive\t4\n"})
    with pytest.raises(MissingInputError, match="u.item"):
        read_table(spark, data_dir, "movies")
    with pytest.raises(MalformedInputError, match="line 2"):
        read_table(spark, data_dir, "ratings")


def test_reads_delivery_directories_including_empty_and_hidden_files(spark, tmp_path):
    files = {
        "7/dataset/dataset/u.data": "é",
        "7/dataset/u.item": "",
        "8/_notes.gz": "x",
        "stray/u.data": "x",
    }
    write_tree(tmp_path / "deliveries", files)
    modified_at = datetime(2024, 3, 10, 2, 30)
    for path in files:
        os.utime(
            tmp_path / "deliveries" / path,
            (0, modified_at.replace(tzinfo=UTC).timestamp()),
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "dataset_files")) == [
        (7, "dataset", "u.item", modified_at, b""),
        (7, "dataset/dataset", "u.data", modified_at, b"\xe9"),
        (8, "", "_notes.gz", modified_at, b"x"),
    ]


def test_reads_run_log_from_experiment_directories(spark, tmp_path):
    files = {
        "5/meta.yaml": "name: the experiment\n",
        "5/a/meta.yaml": "end_time: 1900\nexperiment_id: '5'\nlifecycle_stage: active\nstart_time: 1000\nstatus: 3\n",
        "5/a/params/model_choice": LOGISTIC,
        "5/a/metrics/f1_score": "1500 0.61 0\n1500 0.61 0\n",
        "5/b/meta.yaml": "end_time: null\nlifecycle_stage: active\nstart_time: 2000\nstatus: 4\n",
        "5/a/artifacts/model/MLmodel": (
            'run_id: a\nsignature:\n  inputs: \'[{"name": "Children\'\'s"}, {"name":\n    "War"}]\'\n'
        ),
        "models/engagement/version-2/meta.yaml": "creation_timestamp: 1800\nrun_id: a\nstatus: READY\n",
    }
    write_tree(tmp_path / "experiments", files)
    assert collect_sorted_rows(run_log.build_run_table(spark, str(tmp_path))) == [
        ("a", 5, "finished", 900, LOGISTIC, None, None, None, None, 0.61),
        ("b", 5, "failed", *[None] * 7),
    ]
    expected_model_info = ("engagement", 2, 1, "a", 1800, 2, LOGISTIC, 0.61)
    assert collect_sorted_rows(run_log.latest_model_info(spark, str(tmp_path))) == [
        expected_model_info
    ]
    assert read_table(spark, str(tmp_path), "model_versions").first().input_columns == [
        "Children's",
        "War",
    ]


def pairs(spark, **values: int):
    return create_small_dataframe(
        spark,
        ({"key": key, "value": value} for key, value in values.items()),
        "key string, value int",
    )


def test_keyed_table_keeps_latest_row_across_snapshots(spark, output, monkeypatch):
    monkeypatch.setattr(commit_table, "SNAPSHOT_INTERVAL", 3)
    table = CommitTable(Location(spark, output), "key string, value int", ["key"])
    expected = {}
    for updates in ({"a": 5, "b": 5}, {"a": 4}, {}, {"c": 3}, {"b": None}):
        table.commit(pairs(spark, **updates))
        expected |= updates
        assert (
            dict(collect_sorted_rows(CommitTable.open(spark, str(output)).read()))
            == expected
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_table_read_avoids_listing_all_commits(spark, output, monkeypatch):
    write_tree(
        output,
        {f"commit-{commit_no:010d}/empty/_SUCCESS": "" for commit_no in range(2050)},
    )
    table = CommitTable(Location(spark, output), "key string, value int", ["key"])
    table.commit(pairs(spark, a=1), 2050)
    original_glob, patterns = Location.glob, []
    monkeypatch.setattr(
        Location,
        "glob",
        lambda folder, pattern: patterns.append(pattern)
        or original_glob(folder, pattern),
    )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert len(patterns) < 40 and not any(
        "*" in pattern.partition("/")[0] for pattern in patterns
    )


@pytest.mark.parametrize("key", [["key"], []], ids=["upserts", "appends"])
def test_table_with_flat_commit_layout_supports_reads_and_new_commits(
    spark, output, key
):
    for commit_no, updates in enumerate([{"a": 1, "bb": 1}, {"a": 2}]):
        commit_df = pairs(spark, **updates).selectExpr(
            "*", f"{commit_no}L AS commit_no"
        )
        commit_df.write.parquet(str(output / f"commit-{commit_no:010d}-attempt"))
    table = CommitTable(
        Location(spark, output), "key string, value int", key, length("key")
    )
    expected_a_rows = [("a", 2)] if key else [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.read()) == [*expected_a_rows, ("bb", 1)]
    table.commit(pairs(spark, a=2), 1)
    table.commit(pairs(spark, c=3))
    reopened_table = CommitTable(table.folder, table.schema, key, table.bucket)
    assert collect_sorted_rows(reopened_table.read()) == [
        *expected_a_rows,
        ("bb", 1),
        ("c", 3),
    ]
    assert collect_sorted_rows(reopened_table.read([1])) == [*expected_a_rows, ("c", 3)]


def test_rejects_upsert_that_skips_a_commit_number(spark, output):
    with pytest.raises(MissingInputError, match="lacks commit 0"):
        CommitTable(Location(spark, output), "key string, value int", ["key"]).commit(
            pairs(spark, a=1), 1
        )


def test_commits_are_idempotent_and_atomic(spark, output):
    table = CommitTable(Location(spark, output), "key string, value int")
    table.commit(pairs(spark, a=1), 0)
    table.commit(pairs(spark, a=1), 0)
    with pytest.raises(Exception, match="half-way"):
        table.commit(
            spark.range(8).selectExpr(
                "'b' AS key", "if(id < 7, 1, raise_error('half-way')) AS value"
            ),
            1,
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.commit(pairs(spark, b=2), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_save_table_does_not_overwrite_unmanaged_directory(spark, output):
    write_tree(output, {"ratings/precious.txt": "keep"})
    with pytest.raises(UnmanagedOutputError):
        save_table(spark.range(1), Location(spark, output / "ratings"))
    assert read_files(output) == {"ratings/precious.txt": b"keep"}


def test_file_sink_prevents_path_traversal_and_collisions(spark, tmp_path):
    paths = [
        "../up",
        "%2E./up",
        "/root",
        "a//b",
        "a/%/b",
        "a/./b",
        "é x/.hidden",
        "a/b.gz",
    ]
    files_df = create_small_dataframe(
        spark,
        ({"path": p, "content": p.encode()} for p in paths),
        "path string, content binary",
    )
    target = Location(spark, tmp_path / "a target%")
    manifest = write_files(files_df, target)
    assert read_files(tmp_path) == {
        f"a target%/{encode_path(path)}": path.encode() for path in paths
    }
    assert len(read_files(tmp_path)) == len(paths)

    verify_files(manifest, target)
    (tmp_path / "a target%/a/b.gz").write_bytes(b"cut")
    with pytest.raises(IncompletePublishError, match="a/b.gz"):
        verify_files(manifest, target)


def test_tables_are_staged_in_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_workspace_deletes_staged_tables_unless_retained(spark):
    with workspace(spark) as retain:
        temp_df = stage(spark.range(3))
        retained_df = retain(temp_df.filter("id > 0"))
    assert not any(Location(spark, file).exists() for file in temp_df.inputFiles())
    assert collect_sorted_rows(retained_df) == [(1,), (2,)]


def test_failed_write_leaves_no_partial_file(spark, output):
    content_expr = (
        "cast(if(id < 25000, 'x', raise_error('half-way')) AS binary) AS content"
    )
    with pytest.raises(Exception, match="half-way"):
        write_files(
            spark.range(0, 30_000, 1, 1).selectExpr("'a/file' AS path", content_expr),
            Location(spark, output),
        )
    assert read_files(output) == {}


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ReelcastError, match="spark.checkpoint.dir"):
        shared_folder(spark)
