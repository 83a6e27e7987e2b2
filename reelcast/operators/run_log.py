"""Parse run log files into tables and compare runs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    lit,
    lower,
    min_by,
    split,
    struct,
    substr,
    translate,
    try_subtract,
    when,
    zeroifnull,
)

from reelcast.config import ARTIFACTS, FOREST, MODEL_TYPES
from reelcast.functions.columns import (
    literal_array,
    regex_fullmatch,
    named_struct,
    switch,
    explode_structs,
)
from reelcast.functions.metrics import LOGGED_SCORES, SCORES
from reelcast.functions.time import utc_date
from reelcast.operators.ranking import max_row_per_key
from reelcast.sources.schemas import RUN_STATUS, VERSION_PARAM

# One line of a metric file: timestamp, value and step.
_METRIC_POINT_PATTERN = (
    r"[0-9]{1,18} [+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? [0-9]{1,18}"
)

# The parameter key for the model type, and the legacy key used by older runs.
_TYPE_PARAM = "model_type"
_LEGACY_TYPE_PARAM = "model_choice"


def is_active() -> Column:
    return col("lifecycle_stage") == "active"


def is_usable() -> Column:
    return is_active() & (col("status") == RUN_STATUS["finished"])


def _select_files_in_folder(
    run_files: DataFrame,
    folder: str,
    name_col: str,
    file_names: Iterable[str] | None = None,
) -> DataFrame:
    """Select ``run_id``, relative path (as ``name_col``) and ``file_text`` for all or the named files in a folder."""
    path, prefix = col("file_path"), f"{folder}/"
    path_filter = (
        path.startswith(prefix)
        if file_names is None
        else path.isin([prefix + name for name in file_names])
    )
    return run_files.filter(path_filter).select(
        "run_id", substr(path, lit(len(prefix) + 1)).alias(name_col), "file_text"
    )


def parse_metric_points(
    run_files: DataFrame, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Parse the well-formed, finite points of the given metrics (all by default). Duplicate lines are kept."""
    fields = split("line", " ")
    # Adding zero normalises -0.0 to 0.0, so that equal points have the same representation.
    value = get(fields, 1).try_cast("double") + 0.0
    point_cols = {
        "metric_value": value,
        "step": get(fields, 2).try_cast("bigint"),
        "logged_at": get(fields, 0).try_cast("bigint"),
    }
    return (
        _select_files_in_folder(run_files, "metrics", "metric", metrics)
        .select("run_id", "metric", explode(split("file_text", "\n")).alias("line"))
        .filter(
            regex_fullmatch(col("line"), _METRIC_POINT_PATTERN)
            & (F.abs(value) < float("inf"))
        )
        .withColumns(point_cols)
        .drop("line")
    )


def _point_order() -> Column:
    """Return the sort key whose maximum is a metric's current point: step, then timestamp, then value."""
    return struct("step", "logged_at", "metric_value")


def current_values(points: DataFrame) -> DataFrame:
    """Return the current point and the distinct point count (``n_points``) for each run and metric."""
    by_metric = points.distinct().groupBy("run_id", "metric")
    latest = by_metric.agg(
        F.max(_point_order()).alias("point"), count("*").alias("n_points")
    )
    return latest.select(
        "run_id",
        "metric",
        "point.metric_value",
        "point.step",
        "point.logged_at",
        "n_points",
    )


def extract_run_params(run_files: DataFrame) -> DataFrame:
    """Return run parameters in long format, mapping the legacy model-type key to the current one."""
    params = _select_files_in_folder(run_files, "params", "param").withColumnRenamed(
        "file_text", "param_value"
    )
    param = col("param")
    is_type = param.isin(_TYPE_PARAM, _LEGACY_TYPE_PARAM)
    type_params = params.filter(is_type).withColumn("is_current", param == _TYPE_PARAM)
    preferred = max_row_per_key(type_params, ["run_id"], ["is_current"]).drop(
        "is_current"
    )
    normalised = {
        "param": when(is_type, _TYPE_PARAM).otherwise(param),
        "was_renamed": param == _LEGACY_TYPE_PARAM,
    }
    return params.filter(~is_type).unionByName(preferred).withColumns(normalised)


def summarise_runs(
    run_files: DataFrame, params: Sequence[str] = (), scores: Sequence[str] = ()
) -> DataFrame:
    """Pivot ``model_type``, ``params`` and the current values of ``scores`` to one row per run, in a single shuffle."""

    def param_value(param: str) -> Column:
        return F.max(when(col("param") == param, col("file_text")))

    def current_value(metric: str) -> Column:
        return F.max(when(col("metric") == metric, _point_order()))["metric_value"]

    param_files = _select_files_in_folder(
        run_files, "params", "param", [_TYPE_PARAM, _LEGACY_TYPE_PARAM, *params]
    )
    points = parse_metric_points(run_files, [LOGGED_SCORES[score] for score in scores])
    by_run = param_files.unionByName(points, allowMissingColumns=True).groupBy("run_id")
    return by_run.agg(
        coalesce(param_value(_TYPE_PARAM), param_value(_LEGACY_TYPE_PARAM)).alias(
            "model_type"
        ),
        *(param_value(param).alias(param) for param in params),
        *(current_value(LOGGED_SCORES[score]).alias(score) for score in scores),
    )


def run_table(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return one summary row per active run, including runs that logged nothing."""
    status_name = switch(
        col("status"), {code: name for name, code in RUN_STATUS.items()}
    )
    active_runs = runs.filter(is_active()).select(
        "run_id",
        "experiment_id",
        coalesce(status_name, lit("other")).alias("status_name"),
        try_subtract("end_time", "start_time").alias("duration_ms"),
    )
    return active_runs.join(
        summarise_runs(run_files, ["test_size"], SCORES), "run_id", "left"
    )


def _with_run_date(runs: DataFrame) -> DataFrame:
    return runs.withColumn("run_date", utc_date(col("start_time")))


def _usable_model_runs(
    runs: DataFrame, run_files: DataFrame, **summary_kwargs: Sequence[str]
) -> DataFrame:
    summaries = summarise_runs(run_files, **summary_kwargs).filter(
        col("model_type").isin(*MODEL_TYPES)
    )
    return _with_run_date(runs.filter(is_usable())).join(summaries, "run_id")


def best_runs_per_day(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return the highest-F1 run per experiment and day. Ties go to the random forest, then to the smallest run id."""
    candidates = _usable_model_runs(runs, run_files, scores=["f1_score"]).filter(
        "f1_score IS NOT NULL"
    )
    sort_key = struct(-col("f1_score"), col("model_type") != FOREST, "run_id")
    return candidates.groupBy("experiment_id", "run_date").agg(
        min_by("model_type", sort_key).alias("best_model"),
        min_by("run_id", sort_key).alias("best_run_id"),
        F.max("f1_score").alias("best_f1_score"),
        count("*").alias("n_candidates"),
    )


def daily_artifacts(runs: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return the latest usable run's four artifacts per model name, type and day; ``content`` is null if missing."""
    day = translate(col("run_date").cast("string"), "-", "")
    folder = concat_ws("/", lit("models"), "model_name", lower("model_type"), day)
    candidates = _usable_model_runs(runs, run_files, params=[VERSION_PARAM]).select(
        folder.alias("target_folder"),
        "start_time",
        "run_id",
        col(VERSION_PARAM).try_cast("bigint"),
    )
    return (
        max_row_per_key(candidates, ["target_folder"], ["start_time", "run_id"])
        .withColumn("artifact", explode(literal_array(ARTIFACTS)))
        .join(
            _select_files_in_folder(run_files, "artifacts", "artifact", ARTIFACTS),
            ["run_id", "artifact"],
            "left",
        )
        .withColumn("content", col("file_text").cast("binary"))
        .select(
            "target_folder",
            "artifact",
            "run_id",
            col(VERSION_PARAM).alias("model_version"),
            "content",
        )
    )


def extract_logged_signatures(run_files: DataFrame) -> DataFrame:
    """Return the ``input_columns`` of each run that logged a model signature."""
    inputs = from_json("file_text", "inputs array<struct<feature_name: string>>")[
        "inputs"
    ]["feature_name"]
    return _select_files_in_folder(
        run_files, "artifacts", "name", ["signature"]
    ).select("run_id", inputs.alias("input_columns"))


def build_evaluation_records(
    scores: DataFrame, runs: DataFrame, points: DataFrame
) -> DataFrame:
    """Build four metric records per evaluated run, each one step after that metric's highest step in ``points``."""
    join_keys = ["run_id", "metric"]
    metrics = (
        named_struct(metric=metric, metric_value=col(score))
        for score, metric in LOGGED_SCORES.items()
    )
    next_steps = points.groupBy(join_keys).agg((F.max("step") + 1).alias("step"))
    return (
        scores.join(_with_run_date(runs), "run_id")
        .select("run_id", "run_date", explode_structs(metrics))
        .join(next_steps, join_keys, "left")
        .select(
            *join_keys, "metric_value", zeroifnull("step").alias("step"), "run_date"
        )
    )
