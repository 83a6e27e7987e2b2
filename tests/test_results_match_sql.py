"""Test every job that has a SQL equivalent against its reference query in DuckDB."""

import pyarrow.parquet as pq
import pytest

from reelcast.jobs import JOBS
from reelcast.operators import delivered_splits, joins
from reelcast.sources import delimited
from tests.support import ARROW_COLUMNS, JOB_SQL, assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory, small_data):
    models = pq.read_table(f"{small_data}/stored_models.parquet").to_pylist()
    tables = dict.fromkeys(ARROW_COLUMNS, []) | {"stored_models": models}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def as_if_large(no_broadcast, monkeypatch):
    """Force the large-data code paths on small inputs: salted joins and splitting files into chunks and blocks."""
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.2)
    monkeypatch.setattr(delimited, "LINES_PER_PIECE", 4)
    monkeypatch.setattr(delivered_splits, "LINES_PER_BLOCK", 2)


@pytest.mark.parametrize("name", JOB_SQL)
def test_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(JOBS[name](spark, small_data), small_data, JOB_SQL[name])


@pytest.mark.parametrize("name", JOB_SQL)
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, awkward, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, JOB_SQL[name])


@pytest.mark.parametrize("name", JOB_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(JOBS[name](spark, empty_data), empty_data, JOB_SQL[name])
