"""Test helpers for writing input tables, reading job outputs and comparing results against DuckDB."""

import importlib
import json
import math
import pkgutil
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

import reelcast.plans
from reelcast.functions.movies import GENRE_COLUMNS
from reelcast.jobs import JOBS
from reelcast.models.trees import NODE_TYPE
from reelcast.streaming import results_sql

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")

ARROW_COLUMNS = {
    "ratings": dict(
        line_no=_LONG, user_id=_LONG, movie_id=_LONG, rating=_INT, rated_at=_LONG
    ),
    "movies": dict(
        movie_id=_LONG,
        title=_TEXT,
        release_date=_TEXT,
        video_release_date=_TEXT,
        info_url=_TEXT,
    )
    | dict.fromkeys(GENRE_COLUMNS.values(), _INT),
    "users": dict(
        user_id=_LONG, age=_INT, gender=_TEXT, occupation=_TEXT, zip_code=_TEXT
    ),
    "dataset_files": dict(
        delivery_id=_LONG,
        folder=_TEXT,
        file_name=_TEXT,
        modified_at=_TIME,
        file_bytes=pa.binary(),
    ),
    "requests": dict(request_id=_LONG, received_at=_TIME, body=_TEXT),
    "stored_models": dict(
        model_version=_LONG,
        model_type=_TEXT,
        loaded_at=_TIME,
        year_mean=_DOUBLE,
        year_scale=_DOUBLE,
        genres=pa.list_(_TEXT),
        genders=pa.list_(_TEXT),
        ages=pa.list_(_INT),
        occupations=pa.list_(_TEXT),
        intercept=_DOUBLE,
        weights=pa.list_(_DOUBLE),
        trees=pa.list_(pa.list_(NODE_TYPE)),
    ),
    "runs": dict(
        run_id=_TEXT,
        experiment_id=_LONG,
        run_name=_TEXT,
        model_name=_TEXT,
        status=_INT,
        start_time=_LONG,
        end_time=_LONG,
        lifecycle_stage=_TEXT,
    ),
    "run_files": dict(run_id=_TEXT, file_path=_TEXT, file_text=_TEXT),
    "model_versions": dict(
        model_name=_TEXT,
        version_no=_LONG,
        run_id=_TEXT,
        creation_time=_LONG,
        status=_TEXT,
        input_columns=pa.list_(_TEXT),
    ),
    "holdout_predictions": dict(
        run_id=_TEXT,
        fold=_INT,
        user_id=_LONG,
        movie_id=_LONG,
        rating=_INT,
        probability=_DOUBLE,
        prediction=_INT,
    ),
}

_SQL_MODULES = [results_sql] + [
    importlib.import_module(f"reelcast.plans.{module.name}")
    for module in pkgutil.iter_modules(reelcast.plans.__path__)
    if module.name.endswith("_sql")
]
JOB_SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build an input table from dicts or from tuples in column order. Omitted fields are null."""
    columns = ARROW_COLUMNS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_tables(folder: Path, **tables: list) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def movie(
    movie_id: int, release_date: str | None, *genres: str, title: str = "Untitled"
) -> dict:
    genre_flags = {
        column: int(genre in genres) for genre, column in GENRE_COLUMNS.items()
    }
    return {
        "movie_id": movie_id,
        "title": title,
        "release_date": release_date,
        **genre_flags,
    }


def make_delivery_row(
    delivery_id: int, file_name: str, text: str, day: int = 1, folder: str = "dataset"
) -> tuple:
    return (
        delivery_id,
        folder,
        file_name,
        datetime(2024, 5, day),
        text.encode("latin-1"),
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_glob}')"
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, sorting on float columns last to tolerate rounding differences."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    non_float_indices = [
        idx
        for idx, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    sort_indices = non_float_indices + [
        idx for idx in range(table.num_columns) if idx not in non_float_indices
    ]
    return sorted(
        rows, key=lambda row: [(row[idx] is not None, row[idx]) for idx in sort_indices]
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"found columns {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual, expected)


def read_text_lines(folder: Path) -> list[str]:
    """Read all lines of a text output, with part files sorted by name."""
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def read_rows(table_path: Path) -> list[dict]:
    """Read the rows of a Parquet output without Spark."""
    return pq.read_table(table_path).to_pylist()


def read_json_rows(table_path: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in sorted(table_path.glob("*.json"))
        for line in part_file.read_text().splitlines()
    ]


def read_logged_runs(tracking_dir: Path) -> list[dict]:
    """Return the logged runs sorted by start time, each with its file contents keyed by path."""
    files = read_rows(tracking_dir / "run_files.parquet")
    runs = sorted(
        read_json_rows(tracking_dir / "runs.json"), key=lambda run: run["start_time"]
    )
    return [
        run
        | {
            f["file_path"]: f["file_text"]
            for f in files
            if f["run_id"] == run["run_id"]
        }
        for run in runs
    ]


def get_metric_values(run: dict, metric: str) -> list[float]:
    return [float(line.split()[1]) for line in run[f"metrics/{metric}"].splitlines()]


def read_files(folder: Path) -> dict[str, bytes]:
    """Return file contents keyed by relative path, excluding the checksum files from Hadoop's local file system."""
    files = (
        path for path in folder.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}


def to_tsv_line(*fields: object) -> str:
    return "\t".join("" if field is None else str(field) for field in fields)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def make_request_body(**overrides: object) -> str:
    """Build a valid synthetic JSON request body, with optional field overrides."""
    defaults = {
        "user_id": 1,
        "movie_id": 10,
        "age": 25,
        "gender": "F",
        "occupation": "nurse",
    }
    return json.dumps(
        defaults | {"genres": ["Drama"], "release_year": 1995} | overrides
    )


def make_stored_model(
    version: int, loaded_at: datetime = datetime(2024, 1, 1), intercept: float = 0.0
) -> dict:
    """Build a ``stored_models`` row for an intercept-only logistic regression."""
    encodings = {
        "genres": ["Drama"],
        "genders": ["F"],
        "ages": [25],
        "occupations": ["nurse"],
    }
    fitted_params = {
        "year_mean": 2000.0,
        "year_scale": 10.0,
        "intercept": intercept,
        "weights": [0.0] * 5,
        "trees": [],
    }
    return (
        {
            "model_version": version,
            "model_type": "LogisticRegression",
            "loaded_at": loaded_at,
        }
        | encodings
        | fitted_params
    )
