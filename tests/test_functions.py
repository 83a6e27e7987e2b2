"""Tests for column expressions against Python's arithmetic, date handling and JSON parser."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col

from reelcast.frames import create_small_dataframe
from reelcast.functions.columns import floor_div
from reelcast.functions.movies import release_year
from reelcast.functions.time import unix_seconds, utc_date
from reelcast.operators.evaluation import evaluate
from reelcast.operators.requests import REQUEST_FIELDS, validate
from tests.support import make_request_body


def evaluate_expression(spark, expression, column_ddl: str, values: list) -> list:
    """Evaluate the expression for each value of a single column, declared in ``column_ddl`` as ``name type``."""
    df = create_small_dataframe(
        spark, ({column_ddl.split()[0]: value} for value in values), column_ddl
    )
    return df.select(expression).toArrow()[0].to_pylist()


def test_floor_div_matches_python_across_int64_range(spark):
    values = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    assert evaluate_expression(spark, floor_div(col("x"), 7), "x bigint", values) == [
        value // 7 for value in values
    ]


def test_time_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999),
    ]
    epoch_seconds = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)
        for timestamp in timestamps
    ]
    assert (
        evaluate_expression(
            spark, unix_seconds(col("t")), "t timestamp_ntz", timestamps
        )
        == epoch_seconds
    )
    expected_dates = [
        datetime.fromtimestamp(seconds, UTC).date() for seconds in epoch_seconds
    ]
    assert (
        evaluate_expression(spark, utc_date(col("s") * 1000), "s bigint", epoch_seconds)
        == expected_dates
    )


def test_release_year_requires_valid_date_in_exact_format(spark):
    year_by_date = {
        "07-Mar-1994": 1994,
        "7-mAR-1994": 1994,
        "29-Feb-2000": 2000,
        "01-Jan-0001": 1,
        "10-Oct-1582": 1582,
    }
    invalid_dates = [
        "29-Feb-1900",
        "0-Jan-1999",
        "1-Jan-0000",
        "1-Jan-95",
        "1-June-1995",
        "1-Jan-1995 ",
        "1-Jan-1995\n",
        "",
    ]
    actual = evaluate_expression(
        spark,
        release_year(),
        "release_date string",
        [*year_by_date, *invalid_dates, None],
    )
    assert actual == [*year_by_date.values(), *[None] * (len(invalid_dates) + 1)]


@pytest.mark.parametrize(
    "counts", [(2, 3, 0, 0), (5, 1, 2, 7), (0, 0, 4, 0), (0, 3, 4, 0)]
)
def test_weighted_metrics_match_mllib(spark, counts):
    confusion_cells = [(1.0, 1.0), (0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    rows = [cell for cell, n in zip(confusion_cells, counts) for _ in range(n)]
    predictions_df = spark.createDataFrame(rows, ["engagement", "prediction"])
    metrics = evaluate(predictions_df, []).first()
    mllib_names = {
        "accuracy": "accuracy",
        "precision_score": "weightedPrecision",
        "recall_score": "weightedRecall",
    }
    for metric_name, mllib_name in (mllib_names | {"f1_score": "f1"}).items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="engagement", metricName=mllib_name
        )
        assert metrics[metric_name] == pytest.approx(evaluator.evaluate(predictions_df))


def coerce_request_field(name: str, value: object) -> object:
    if name == "genres":
        return (
            value
            if isinstance(value, list)
            and all(isinstance(genre, str) for genre in value)
            else None
        )
    if name in ("gender", "occupation"):
        return value if isinstance(value, str) else None
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        value = Decimal(value)
    return (
        int(value)
        if isinstance(value, Decimal)
        and -(2**63) <= value < 2**63
        and value == int(value)
        else None
    )


def validate_request_in_python(body: str | None) -> dict:
    try:
        payload = json.loads(
            body, parse_int=Decimal, parse_float=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return {"status": "not_an_object", "bad_field": None}
    fields = {
        name: coerce_request_field(name, payload.get(name)) for name in REQUEST_FIELDS
    }
    for name in (name for name, value in fields.items() if value is None):
        return {
            "status": "wrong_type" if name in payload else "missing",
            "bad_field": name,
        }
    return {"status": "valid", "bad_field": None} | fields


def make_edge_case_bodies() -> list[str | None]:
    """Generate synthetic request bodies, most of them deliberately malformed."""
    literals = [
        *(
            "25",
            "-0",
            "25.0",
            "25.50",
            "2.5e1",
            "2500E-2",
            "1e18",
            "1e19",
            "1e999",
            "1e-999",
            "0e0",
            "025",
            "+25",
        ),
        *(
            "25.",
            "0e999",
            "-0.0",
            "1E+2",
            "1e99999999999",
            "0.0000000000000000000000000000000000000000025e43",
        ),
        *(
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808",
            "-9223372036854775809",
        ),
        *(
            "9223372036854775807.0",
            "9.007199254740993e15",
            "25." + "0" * 50,
            "25." + "0" * 50 + "1",
            "9" * 60,
        ),
        *(
            '"25"',
            '"-007"',
            '"25.0"',
            '" 25"',
            '"25\\n"',
            '"+25"',
            '"٢٥"',
            '"\\u0032"',
            '""',
            '"' + "9" * 19 + '"',
        ),
        *(
            "true",
            "null",
            "NaN",
            "Infinity",
            '"NaN"',
            "'x'",
            '"a\tb"',
            '"a\\xb"',
            '"a\\"b\\\\"',
            '"\U0001f3ac"',
        ),
        *(
            "[]",
            "[ ]",
            '["a"]',
            '["a",]',
            '["a",,"b"]',
            '["a",null]',
            "[null]",
            '["a",1]',
            '[1,"a"]',
        ),
        *('[["a"]]', "[{}]", '[":a"]', '"25:"', '":25"', '"[]"'),
        *(
            '["a",true]',
            "{}",
            '{"age":1}',
            '{"a":1,"a":2}',
            '{"b":{"a":1,"a":2}}',
            '{"a"}',
            '"' + "x" * 70_000 + '"',
        ),
    ]
    body = make_request_body()
    bodies = [
        None,
        "",
        " ",
        "null",
        "{}",
        "[]",
        f"[{body}]",
        f"[{body}",
        f"{body},{body}",
        f"{body}]",
        f"\n{body}\t",
    ]
    bodies += [
        "\ufeff" + body,
        body + "\0",
        body + "//",
        body.replace("age", "\\u0061ge"),
        body.replace("age", "Age"),
    ]
    bodies += [
        make_request_body(genres=["Drama"] * 50_000),
        make_request_body(occupation='é"' * 50_000),
    ]
    for name in ("age", "gender", "genres", "other"):
        for literal in literals:
            field = f'"{name}": {literal}'
            bodies += [f"{{{field}, {body[1:]}", f"{body[:-1]}, {field}}}"]
    rng = random.Random(3)
    for _ in range(3000):
        offset = rng.randrange(len(body))
        bodies.append(
            body[:offset]
            + rng.choice(["", *'{}[]",:.-e0 \\\n'])
            + body[offset + rng.randrange(3) :]
        )
    return bodies


def test_request_validation_matches_strict_json_parser(spark):
    requests_df = create_small_dataframe(
        spark, ({"body": body} for body in make_edge_case_bodies()), "body string"
    )
    mismatches = []
    for row in validate(requests_df).toArrow().to_pylist():
        expected = validate_request_in_python(row["body"])
        if row | expected != row:
            mismatches.append(
                (row["body"][:200], row["status"], row["bad_field"], row["age"])
            )
    assert mismatches == []
