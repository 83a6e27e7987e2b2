"""Model registry operations: assign versions to finished runs, and summarise and compare versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_size,
    asc_nulls_last,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from reelcast.functions.columns import named_struct, explode_structs
from reelcast.functions.time import now_millis
from reelcast.operators.joins import lookup_join
from reelcast.operators.ranking import with_row_number, with_row_number_per_key
from reelcast.operators.run_log import (
    is_usable,
    extract_logged_signatures,
    summarise_runs,
)
from reelcast.sources.schemas import READY


def _is_ready() -> Column:
    return col("status") == READY


def assign_new_versions(
    runs: DataFrame, registry: DataFrame, run_files: DataFrame
) -> DataFrame:
    """Assign each model's next version numbers to the usable runs not yet in ``registry``, ordered by end time.

    Each version gets the signature logged by its run, if any.
    """
    usable = runs.filter(is_usable()).select("run_id", "model_name", "end_time")
    unregistered = usable.join(registry.select("run_id").distinct(), "run_id", "anti")
    numbered = with_row_number_per_key(
        unregistered, "model_name", [asc_nulls_last("end_time"), "run_id"], "place"
    )
    max_versions = registry.groupBy("model_name").agg(
        F.max("version_no").alias("highest")
    )
    with_signatures = lookup_join(numbered, max_versions, ["model_name"], "left").join(
        extract_logged_signatures(run_files), "run_id", "left"
    )
    return with_signatures.select(
        "model_name",
        (zeroifnull("highest") + col("place")).alias("version_no"),
        "run_id",
        now_millis().alias("creation_time"),
        lit(READY).alias("status"),
        "input_columns",
    )


def get_latest_versions(registry: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return the latest ready version of each model, with its feature count and logged model type and F1 score."""
    version = struct(
        "version_no",
        "run_id",
        "creation_time",
        array_size("input_columns").alias("feature_count"),
    )
    return (
        registry.filter(_is_ready())
        .groupBy("model_name")
        .agg(F.max(version).alias("latest"), count("*").alias("n_versions"))
        .select("model_name", "n_versions", "latest.*")
        .join(summarise_runs(run_files, scores=["f1_score"]), "run_id", "left")
        .select(
            *("model_name", "version_no", "n_versions", "run_id", "creation_time"),
            *("feature_count", "model_type", "f1_score"),
        )
    )


def diff_signatures(registry: DataFrame) -> DataFrame:
    """Return the feature names added or removed between consecutive ready versions that have a signature.

    Previous versions are found by a self-join on row number, so a model with many versions isn't sent to one task.
    """
    with_signatures = registry.filter(_is_ready() & isnotnull("input_columns"))
    versions = with_signatures.select(
        "model_name", "version_no", array_compact("input_columns").alias("names")
    )
    numbered = with_row_number(versions, ["model_name", "version_no"], "place")
    previous = numbered.withColumnsRenamed(
        {"version_no": "previous_version", "names": "previous_names"}
    )
    changes = [
        named_struct(
            change_type="added", changed=array_except("names", "previous_names")
        ),
        named_struct(
            change_type="removed", changed=array_except("previous_names", "names")
        ),
    ]
    return (
        numbered.join(
            previous.withColumn("place", col("place") + 1), ["model_name", "place"]
        )
        .select(
            "model_name", "version_no", "previous_version", explode_structs(changes)
        )
        .withColumn("feature_name", explode("changed"))
        .select(
            "model_name",
            "version_no",
            "feature_name",
            "previous_version",
            "change_type",
        )
    )
