"""Jobs that query and update the run log and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelcast.functions.time import now_millis
from reelcast.operators import registry, run_log
from reelcast.operators.evaluation import evaluate, get_scored_rows
from reelcast.sources.commit_table import CommitTable
from reelcast.sources.scratch import stage
from reelcast.sources.sinks import output_folder
from reelcast.sources.tables import read_optional_table, read_table, read_tables

METRIC_LOG_SCHEMA = (
    "run_id string, metric string, metric_value double, step bigint, logged_at bigint"
)


def read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and the number of distinct points for each logged metric.

    The latest point is chosen by step, then by timestamp. Malformed lines and values such as ``nan`` are ignored.
    """
    return run_log.current_values(
        run_log.parse_metric_points(read_table(spark, data_dir, "run_files"))
    )


def read_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged parameter, with its value as a string.

    The legacy ``model_choice`` parameter is reported as ``model_type`` and flagged with ``was_renamed``.
    """
    return run_log.extract_run_params(read_table(spark, data_dir, "run_files"))


def build_run_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row per active run, with its status, duration, model type, test size and four evaluation metrics.

    Replaces the contents of ``run_table``, which removes deleted runs. Values that a run hasn't logged are null.
    """
    records = run_log.run_table(*read_tables(spark, data_dir, "runs", "run_files"))
    return CommitTable(
        output_folder(spark, output_dir) / "run_table", records.schema, ["run_id"]
    ).replace(records)


def best_model_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the finished run with the highest logged F1 for each experiment and UTC day.

    Ties are broken in favour of the random forest. Replaces the contents of ``best_models``, so a previous best run
    is removed once it is deleted or outperformed by a later run.
    """
    best_runs = run_log.best_runs_per_day(
        *read_tables(spark, data_dir, "runs", "run_files")
    )
    key_cols = ["experiment_id", "run_date"]
    return CommitTable(
        output_folder(spark, output_dir) / "best_models", best_runs.schema, key_cols
    ).replace(best_runs)


def append_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each run's holdout predictions and append the four metrics to ``metric_log`` as its latest values.

    Points from the metric files are appended too. Records already in the log are skipped.
    """
    predictions, runs, run_files = read_tables(
        spark, data_dir, "holdout_predictions", "runs", "run_files"
    )
    points = run_log.parse_metric_points(run_files)
    records = stage(
        run_log.build_evaluation_records(
            evaluate(get_scored_rows(predictions), ["run_id"]), runs, points
        )
    )
    metric_log = CommitTable(
        output_folder(spark, output_dir) / "metric_log", METRIC_LOG_SCHEMA
    )
    existing = metric_log.read()
    new_records = records.join(
        existing, ["run_id", "metric", "metric_value", "step"], "anti"
    ).drop("run_date")
    metric_log.commit(
        points.subtract(existing).unionByName(
            new_records.withColumn("logged_at", now_millis())
        )
    )
    return records


def register_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each finished, unregistered run as the next version of its model and return the updated registry.

    Rows imported from ``model_versions`` and the new versions are written to ``registry`` in a single commit, so the
    job is atomic and idempotent. On a key conflict, the existing ``registry`` row takes precedence. A new version
    uses the signature that its run logged in ``run_files``, if any.
    """
    runs, source_versions = read_tables(spark, data_dir, "runs", "model_versions")
    run_files = read_optional_table(spark, data_dir, "run_files")
    key_cols = ["model_name", "version_no"]
    table = CommitTable(
        output_folder(spark, output_dir) / "registry", source_versions.schema, key_cols
    )
    stored_versions = table.read()
    imported_versions = source_versions.join(stored_versions, key_cols, "anti")
    existing_versions = stored_versions.unionByName(imported_versions)
    table.commit(
        imported_versions.unionByName(
            registry.assign_new_versions(runs, existing_versions, run_files)
        )
    )
    flagged = table.read().join(
        existing_versions.select(*key_cols, lit(False).alias("is_new")),
        key_cols,
        "left",
    )
    return flagged.select(*key_cols, "run_id", "status", "is_new").fillna(
        {"is_new": True}
    )


def latest_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest ready version of each model, with its type, feature count and F1.

    Values that the version's run didn't log are null, with no fallback to an older version.
    """
    return registry.get_latest_versions(
        *read_tables(spark, data_dir, "model_versions", "run_files")
    )


def signature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input features ``added`` or ``removed`` in each ready model version.

    Each version is compared with the most recent earlier ready version that has an input signature.
    """
    return registry.diff_signatures(read_table(spark, data_dir, "model_versions"))
