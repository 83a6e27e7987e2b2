"""A small edge-case dataset covering all ten tables: nulls, ties, extreme ids, hot keys and malformed text.

All data is synthetic, and the malformed lines and request bodies are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from reelcast.functions.movies import GENRE_COLUMNS, GENRES
from tests.support import write_tables

HOT_USER, HOT_MOVIE = 7, -3
USER_IDS = [HOT_USER, 0, -1, 2**63 - 1, -(2**63), *range(100, 135)]
MOVIE_IDS = [HOT_MOVIE, 0, 2**62, *range(1, 160)]
GENDERS = ["F", "M", "f", "", "nan", "it's ${x}", None]
AGES = [-1, 0, 7, 10, 11, 118, 2**31 - 1, None]
OCCUPATIONS = [
    "nurse",
    "Nurse",
    "nurse ",
    "pâtissier",
    "back\\slash",
    'say "hi"',
    "～",
    "\U0001f3ac",
    "",
    None,
]
DATES = [
    *(
        "07-Mar-1994",
        "7-mar-1994",
        "01-JAN-0001",
        "29-Feb-2000",
        "31-Dec-2023",
        "15-Oct-1582",
        "10-Oct-1582",
    ),
    *(
        "29-Feb-1900",
        "31-Apr-2001",
        "00-Jan-1999",
        "01-Jan-0000",
        "1-Jan-95",
        " 01-Jan-1995",
        "01-Jan-1995\n",
    ),
    *("01-Sept-1995", "1995-01-01", "٠١-Jan-1995", "01-Foo-1995", "", None),
]

# The test session's time zone has a DST transition within a day after this timestamp.
START = datetime(2024, 3, 9, 20)
START_EPOCH_SECONDS = int(START.replace(tzinfo=UTC).timestamp())
SECONDS_PER_WEEK = 604_800
DELAYS = [
    -1,
    0,
    1,
    23_000,
    86_400,
    SECONDS_PER_WEEK - 1,
    SECONDS_PER_WEEK,
    SECONDS_PER_WEEK + 1,
    2 * SECONDS_PER_WEEK,
    3 * SECONDS_PER_WEEK + 5,
]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    line_numbers = rng.sample(
        [-(2**63), 2**63 - 1, *range(-50, 700), *range(10**15, 10**15 + 7510, 10)], 1503
    )
    rows = []
    for index, line_no in enumerate(line_numbers):
        user_id = (
            HOT_USER if index % 3 == 0 else rng.choice([*USER_IDS[:-3], 999, None])
        )
        movie_id = rng.choice(
            [HOT_MOVIE, HOT_MOVIE, *rng.sample([*MOVIE_IDS, 999, None], 4)]
        )
        rated_at = rng.choice(
            [
                *(START_EPOCH_SECONDS + delay for delay in DELAYS),
                0,
                -1,
                START_EPOCH_SECONDS * 1000,
                None,
            ]
        )
        rows.append(
            (
                line_no,
                user_id,
                movie_id,
                rng.choice([1, 2, 3, 4, 4, 5, 5, -1, 10, None]),
                rated_at,
            )
        )
    heavy_user_rows = [
        (2000 + i, 100, movie_id, 3, 5) for i, movie_id in enumerate(MOVIE_IDS[:-4])
    ]
    return (
        rows
        + heavy_user_rows
        + [(3000 + i, 101, movie_id, 5, 5) for i, movie_id in enumerate(MOVIE_IDS)]
    )


def _generate_movies(rng: random.Random) -> list[tuple]:
    flags = [0] * 12 + [1, 1, 2, None]
    return [
        (
            movie_id,
            rng.choice(["Café", "a|b", None]),
            rng.choice(DATES),
            None,
            None,
            *rng.choices(flags, k=19),
        )
        for movie_id in MOVIE_IDS
    ]


def _generate_users(rng: random.Random) -> list[tuple]:
    zip_codes = ["00123", "T8H1N", " ", "", None]
    return [
        (user_id, *map(rng.choice, (AGES, GENDERS, OCCUPATIONS, zip_codes)))
        for user_id in USER_IDS
    ]


def _generate_file_content(rng: random.Random, lines: list[str]) -> bytes:
    corruptions = [
        lambda line: "",
        lambda line: " " + line,
        lambda line: line + "\r",
        lambda line: line + rng.choice("\t| "),
        lambda line: line[: len(line) // 2],
        lambda line: line.replace(
            "1", rng.choice(["+1", "1.0", "²", "-", "9" * 19, "\r", "\x85", "\0"]), 1
        ),
    ]
    lines = [
        rng.choice(corruptions)(line) if rng.random() < 0.15 else line for line in lines
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        line_ending.join(lines) + rng.choice([line_ending, "", "\r"]) if lines else ""
    ).encode("latin-1")


def _generate_delivered_lines(rng: random.Random, file_name: str) -> list[str]:
    def generate_id() -> str:
        return rng.choice(["7", "007", "-3", "0", "-0", "1", "2", "100", "9" * 18, ""])

    dates = [date for date in DATES if date and date.isascii() and "\n" not in date]
    occupations = [*OCCUPATIONS[:6], ""]
    flags = ["0", "0", "1", "01", "2", ""]
    count_labels = ["users", "items", "ratings", "Users", ""]
    genders = ["F", "M", ""]
    genres = [*list(GENRE_COLUMNS)[:4], ""]
    line_generators = {
        "u.data": lambda: "\t".join(
            [generate_id(), generate_id(), rng.choice(["3", "4", ""]), rng.choice("05")]
        ),
        "u.item": lambda: "|".join(
            [
                generate_id(),
                '"Café\\',
                rng.choice(dates),
                "",
                "x",
                *rng.choices(flags, k=19),
            ]
        ),
        "u.user": lambda: "|".join(
            [
                generate_id(),
                generate_id(),
                rng.choice(genders),
                rng.choice(occupations),
                "00123",
            ]
        ),
        "u.info": lambda: f"{rng.choice(['', '5', '6', '7'])} {rng.choice(count_labels)}",
        "u.genre": lambda: f"{rng.choice(genres)}|{rng.choice(['0', '1', '2', '03', '19', ''])}",
        "u.occupation": lambda: rng.choice(occupations),
    }
    generate_line = line_generators.get(file_name, line_generators["u.data"])
    lines = [generate_line() for _ in range(rng.choice([0, 1, 2, 12, 40, 40]))]
    return lines + lines[:3]


def _generate_dataset_files(rng: random.Random) -> list[tuple]:
    file_names = [
        "u.data",
        "u.item",
        "u.user",
        "u.info",
        "u.genre",
        "u.occupation",
        "U.DATA",
        "u6.test",
    ]
    file_names += [f"u{split}.test" for split in "12345ab"]
    return [
        (
            delivery_id,
            folder,
            file_name,
            START + timedelta(hours=rng.choice([0, 3, 6.5, 99])),
            content,
        )
        for delivery_id in [-1, 2**62, *range(22)]
        for folder in rng.sample(
            ["dataset", "dataset/dataset", "Dataset", "dataset2", "../up", ""], 3
        )
        for file_name in file_names
        if rng.random() < 0.85
        for content in [
            _generate_file_content(rng, _generate_delivered_lines(rng, file_name))
        ]
    ]


def _generate_request_body(rng: random.Random) -> str | None:
    payload = {
        "user_id": rng.choice(
            [HOT_USER, HOT_USER, str(HOT_USER), rng.choice(USER_IDS)]
        ),
        "movie_id": rng.choice([HOT_MOVIE, float(HOT_MOVIE), rng.choice(MOVIE_IDS)]),
        "age": rng.choice([7, "010", 11.0, -1, 2**40]),
        "gender": rng.choice(GENDERS[:-1]),
        "occupation": rng.choice(OCCUPATIONS[:-1]),
        "genres": rng.choices([*GENRES[:6], "action", "", "Anime"], k=rng.randrange(4)),
        "release_year": rng.choice([1990, 2000, 2010, "2020", -5]),
    }
    fault_type = rng.randrange(16)
    if fault_type == 0:
        del payload[rng.choice(list(payload))]
    if fault_type in (1, 2, 3):
        invalid_value = rng.choice(
            [None, True, 1.5, 2**63, "", " 7", "7.0", [], [1], [None], {}]
        )
        payload[rng.choice(list(payload))] = invalid_value
    body = json.dumps(
        payload, ensure_ascii=fault_type % 2 == 0, indent=1 if fault_type == 4 else None
    )
    if fault_type == 5:
        single_quoted = body.replace('"', "'")
        return rng.choice(
            [
                None,
                "",
                "null",
                "7",
                f"[{body}]",
                body[:-1],
                body + "x",
                body + body,
                single_quoted,
            ]
        )
    if fault_type == 6:
        suffixes = [', "age": null}', ', "Age": {"a": 1}}']
        return rng.choice(
            ['{"age": "old", ' + body[1:], *(body[:-1] + suffix for suffix in suffixes)]
        )
    return body


def _generate_requests(rng: random.Random) -> list[tuple]:
    timestamps = [
        START + timedelta(seconds=delay + fraction)
        for delay in DELAYS
        for fraction in (0, 0.999)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 5))
    rows = [
        (i * 3 - 20, rng.choice(timestamps), _generate_request_body(rng))
        for i in range(500)
    ]
    return rng.sample(rows + rows[:40] + rows[40:41] * 250, 790)


def _generate_tree(rng: random.Random, n_features: int) -> list[dict]:
    """Generate a random decision tree with the root first and the remaining nodes in arbitrary order."""
    n_splits = rng.randrange(12)
    unused_indices = rng.sample(range(1, 2 * n_splits + 1), 2 * n_splits)
    nodes = [{"leaf_share": rng.random()} for _ in range(2 * n_splits + 1)]
    leaves = [0]
    while unused_indices:
        left = unused_indices.pop()
        right = unused_indices.pop()
        feature = rng.choice([0, rng.randrange(n_features), rng.randrange(n_features)])
        threshold = rng.choice([0.5, 0.5, 0.0, 1.0, -1.0, 2.0])
        split = {
            "feature": feature,
            "threshold": threshold,
            "left_node": left,
            "right_node": right,
        }
        nodes[leaves.pop(rng.randrange(len(leaves)))] = split
        leaves += [left, right]
    return nodes


def _generate_stored_models(rng: random.Random) -> list[tuple]:
    rows = []
    model_specs = [
        (2**40, False, 1),
        (9, True, SECONDS_PER_WEEK),
        (3, False, SECONDS_PER_WEEK),
        (-2, True, 0),
        (5, True, 9**8),
    ]
    for version, is_forest, delay in model_specs:
        vocabularies = [
            rng.sample([*GENRES, "Anime"], 0 if version == -2 else 12),
            rng.sample(GENDERS[:-1], 4),
            rng.sample(AGES[:-1], 4),
            rng.sample(OCCUPATIONS[:-1], 6),
        ]
        n_features = 1 + sum(map(len, vocabularies))
        weights = (
            []
            if is_forest
            else [rng.gauss(0, 0.01), *(rng.gauss(0, 1) for _ in range(n_features - 1))]
        )
        trees = [_generate_tree(rng, n_features) for _ in range(7 * is_forest)]
        model_type = "RandomForestClassifier" if is_forest else "LogisticRegression"
        rows.append(
            (
                version,
                model_type,
                START + timedelta(seconds=delay),
                2000.0,
                10.0,
                *vocabularies,
                0.1,
                weights,
                trees,
            )
        )
    return rows


def _generate_run_tables(rng: random.Random) -> dict[str, list]:
    run_ids = [f"{rng.choice('aZé')}{i}" for i in range(240)]
    names = ["busy", "busy", "busy", "Busy", "../up", "a/b", ""]
    timestamps_ms = [
        START_EPOCH_SECONDS * 1000 + hours * 3_600_000 for hours in (0, 3, 4, 30)
    ] + [-1]
    runs = [
        (
            run_id,
            rng.choice([1, 1, 2**60]),
            None,
            rng.choice(names),
            rng.choice([3, 3, 3, 3, 1, 2, 4, 5]),
        )
        + (
            rng.choice(timestamps_ms),
            rng.choice([*timestamps_ms, None]),
            rng.choice(["active"] * 5 + ["deleted", "Active"]),
        )
        for run_id in run_ids[:-5]
    ]
    metric_lines = [
        "5 0.61 0",
        "05 6.1e-01 00",
        "6 0.5 0",
        "4 -3 1",
        "4 +2. 1",
        "7 0 2",
        "7 -0.0 2",
        "7 .5E1 10",
    ]
    malformed_lines = [
        "9 nan 9",
        "9 1e999 9",
        "9 0.7",
        "9  0.7 9",
        "9 0.7 9\r",
        "9 0.7 9 run",
        "9 1d 9",
        "-9 1 9",
        "",
    ]
    model_types = ["LogisticRegression", "RandomForestClassifier"] * 3 + [
        "randomforestclassifier",
        "",
    ]
    model_type_files = [
        "params/model_type",
        "params/model_choice",
        "params/Model_Choice",
    ]
    other_files = ["params/test_size", "params/a/b", "params/", "tags/x"]
    artifacts = ["artifacts/model", "artifacts/scaler", "artifacts/ohe_user"]
    content_generators = {
        **dict.fromkeys(model_type_files, lambda: rng.choice(model_types)),
        **dict.fromkeys(other_files, lambda: rng.choice(["0.2", " 0.2\n"])),
        **dict.fromkeys(artifacts, lambda: rng.choice(["é\r\n", ""])),
        **dict.fromkeys(
            [
                "metrics/accuracy",
                "metrics/precision",
                "metrics/recall_score",
                "metrics/f1_score",
                "metrics/a/b",
            ],
            lambda: "\n".join(
                rng.choices(metric_lines + malformed_lines, k=rng.randrange(6))
            ),
        ),
    }
    probabilities = [
        0.0,
        0.05,
        0.15,
        0.35,
        0.7,
        0.1 + 0.2,
        1.0,
        1.5,
        float("nan"),
        None,
    ]
    columns = [None, [], ["a", "b"], ["b", "a", "a", None], ["A", "b", "c"], [None]]
    versions = {(rng.choice(names[:-1]), rng.randrange(-3, 400)) for _ in range(150)}
    return {
        "runs": runs,
        "run_files": [
            (run_id, path, generate())
            for run_id in run_ids
            for path, generate in content_generators.items()
            if rng.random() < 0.7
        ],
        "model_versions": [
            (
                *key,
                rng.choice([*run_ids[:60], None]),
                rng.randrange(9),
                status,
                rng.choice(columns),
            )
            for key in sorted(versions)
            for status in [
                rng.choice(["READY", "READY", "READY", "FAILED_REGISTRATION", "ready"])
            ]
        ],
        "holdout_predictions": [
            (
                rng.choice([run_ids[0], rng.choice(run_ids[-40:])]),
                rng.choice([None, 0, 1, 2, 5]),
            )
            + (
                rng.choice([HOT_USER, rng.choice([*USER_IDS, None])]),
                rng.choice([*MOVIE_IDS, None, 999]),
            )
            + (rng.choice([1, 4, 5, None]), rng.choice(probabilities))
            + (rng.choice([0, 1, 1, 1, 2, None]),)
            for _ in range(500)
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        ratings=_generate_ratings(rng),
        movies=_generate_movies(rng),
        users=_generate_users(rng),
        dataset_files=_generate_dataset_files(rng),
        requests=_generate_requests(rng),
        stored_models=_generate_stored_models(rng),
        **_generate_run_tables(rng),
    )
