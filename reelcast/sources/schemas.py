"""Explicit schemas for the input tables. Schema inference is never used."""

from reelcast.functions.movies import GENRE_COLUMNS

TREE_NODE_TYPE = "struct<feature: int, threshold: double, left_node: int, right_node: int, leaf_share: double>"

TABLE_SCHEMAS = {
    "ratings": "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movies": (
        "movie_id bigint, title string, release_date string, video_release_date string, info_url string, "
        + ", ".join(f"{genre_col} int" for genre_col in GENRE_COLUMNS.values())
    ),
    "users": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "dataset_files": (
        "delivery_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary"
    ),
    "requests": "request_id bigint, received_at timestamp_ntz, body string",
    "stored_models": (
        "model_version bigint, model_type string, loaded_at timestamp_ntz, year_mean double, year_scale double, "
        "genres array<string>, genders array<string>, ages array<int>, occupations array<string>, "
        f"intercept double, weights array<double>, trees array<array<{TREE_NODE_TYPE}>>"
    ),
    "runs": (
        "run_id string, experiment_id bigint, run_name string, model_name string, status int, "
        "start_time bigint, end_time bigint, lifecycle_stage string"
    ),
    "run_files": "run_id string, file_path string, file_text string",
    "model_versions": (
        "model_name string, version_no bigint, run_id string, creation_time bigint, status string, "
        "input_columns array<string>"
    ),
    "holdout_predictions": (
        "run_id string, fold int, user_id bigint, movie_id bigint, rating int, probability double, prediction int"
    ),
}

# Status codes used in runs.status.
RUN_STATUS = {"running": 1, "finished": 3, "failed": 4, "killed": 5}

# Values of model_versions.status. Only READY versions may be used.
PENDING = "PENDING_REGISTRATION"
READY = "READY"
FAILED = "FAILED_REGISTRATION"

# Run parameter that records the registered model version.
VERSION_PARAM = "registered_version"
