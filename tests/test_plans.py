"""Test the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from reelcast.jobs import JOBS
from reelcast.models.store import ModelStore
from reelcast.sources.tables import read_table


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Yield a function that runs a job and returns its final plan, with untruncated scan columns and filters."""

    def get_final_plan(job_name: str) -> str:
        result_df = JOBS[job_name](spark, small_data)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scanned_columns(plan: str, table: str) -> list[set[str]]:
    schemas = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "name", ["merge_ratings", "segment_metrics", "audit_test_overlap"]
)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(
    plan_of, no_broadcast, name
):
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan_of(name))


def test_file_name_filter_is_pushed_down_and_contents_are_read_once(plan_of):
    assert "EqualTo(file_name,u.data)" in plan_of("read_rating_files")
    for job_name in ("audit_test_overlap", "audit_fold_cover", "fold_file_inventory"):
        assert (
            sum(
                "file_bytes" in columns
                for columns in get_scanned_columns(plan_of(job_name), "dataset_files")
            )
            == 1
        )


def test_request_body_is_parsed_once_without_python_udfs(plan_of):
    plan = plan_of("encode_requests")
    assert "Python" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", ["dataset_profile", "stage_row_counts"])
def test_ratings_are_scanned_once(plan_of, name):
    assert len(get_scanned_columns(plan_of(name), "ratings")) == 1


def test_recommendations_scan_ratings_once_and_avoid_cross_join(plan_of, no_broadcast):
    plan = plan_of("top_movies_per_user")
    assert len(get_scanned_columns(plan, "ratings")) == 1
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan)


def count_calls(monkeypatch, target_class: type, method_name: str) -> list:
    calls = []
    original = getattr(target_class, method_name)

    def record_call(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target_class, method_name, record_call)
    return calls


@pytest.mark.parametrize(
    "name", ["merge_ratings", "renumber_ids", "top_movies_per_user"]
)
def test_hot_key_detection_runs_once_per_job(
    spark, small_data, no_broadcast, monkeypatch, name
):
    freq_items_calls = count_calls(monkeypatch, type(spark.range(0)), "freqItems")
    JOBS[name](spark, small_data)
    assert len(freq_items_calls) == 1


def test_model_catalogue_prunes_tree_and_weight_columns(
    spark, small_data, plan_of, capsys
):
    ModelStore(read_table(spark, small_data, "stored_models")).catalogue.explain()
    (columns,) = get_scanned_columns(capsys.readouterr().out, "stored_models")
    assert "loaded_at" in columns and not columns & {"trees", "weights"}
