"""Jobs that publish byte-for-byte copies of dataset files and model artifacts to shared storage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, length, lit, sha2

from reelcast.errors import IncompletePublishError
from reelcast.frames import run_concurrently, spread
from reelcast.operators import deliveries
from reelcast.operators.run_log import daily_artifacts
from reelcast.sources.file_sink import verify_files, write_files
from reelcast.sources.manifests import MANIFEST, manifest_json_agg
from reelcast.sources.scratch import stage
from reelcast.sources.sinks import output_folder, resolve_publish_target, save_table
from reelcast.sources.storage import Location
from reelcast.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _report_missing_files(missing: DataFrame, name_col: str, location: Location) -> int:
    """Write one warning row per missing file to ``location``, log counts by ``name_col`` and return the total."""
    counts = dict(save_table(missing, location).groupBy(name_col).count().collect())
    for file_name, n_missing in sorted(counts.items()):
        log.warning(
            "%s was not published in %d cases, which are listed in %s",
            file_name,
            n_missing,
            location,
        )
    return sum(counts.values())


def publish_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    require_complete: bool = False,
) -> DataFrame:
    """Copy each loadable delivery's six standard files to ``data/<delivery>/``, verify them and return a report.

    Unpublished files are recorded in ``warnings``. With ``require_complete``, any unpublished file fails the job
    after the remaining files have been copied. Each folder's manifest lists only the current files, so readers
    ignore stale files left by an earlier version of the delivery.
    """
    files = read_table(spark, data_dir, "dataset_files")
    output = output_folder(spark, output_dir)
    written = write_files(
        deliveries.select_publishable_files(spread(files, "delivery_id")), output
    )
    report = stage(deliveries.build_publication_report(files, written))
    path = concat_ws("/", lit("data"), "delivery_id", lit(MANIFEST)).alias("path")
    by_delivery = spread(report, "delivery_id").groupBy("delivery_id", "n_published")
    manifests = by_delivery.agg(
        path, manifest_json_agg("file_name", col("sha256")).alias("content")
    )
    unpublished = report.filter("status != 'published'").select(
        "delivery_id", "file_name", "status"
    )
    n_missing, *_ = run_concurrently(
        spark,
        lambda: _report_missing_files(unpublished, "file_name", output / "warnings"),
        lambda: verify_files(written, output),
        lambda: write_files(manifests.filter("n_published > 0"), output),
        lambda: write_files(
            manifests.filter("n_published = 0"), output, into_new_folders=False
        ),
    )
    if require_complete and n_missing:
        raise IncompletePublishError(
            f"{n_missing} expected files were not published; see {output / 'warnings'}"
        )
    return report.drop("sha256")


def publish_model_artifacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str | None = "published",
) -> DataFrame:
    """Publish the artifacts of each day's latest model to ``<target>/models/<name>/<type>/<yyyyMMdd>/``.

    Missing artifacts are recorded in ``warnings``, with no fallback to another run: the folder's manifest lists
    the run and its artifacts, and only those are loaded. Without a ``target``, the job is a dry run that only
    reports what it would publish.
    """
    artifacts = stage(
        daily_artifacts(*read_tables(spark, data_dir, "runs", "run_files"))
    )
    key_cols = ("target_folder", "artifact", "run_id")
    exists = isnotnull("content")
    output = output_folder(spark, output_dir)
    if destination := resolve_publish_target(output, target):
        available = artifacts.filter(exists).withColumn(
            "path", concat_ws("/", "target_folder", "artifact")
        )
        run_concurrently(
            spark,
            lambda: write_files(spread(available, "path"), destination),
            lambda: _report_missing_files(
                artifacts.filter(~exists).select(*key_cols),
                "artifact",
                output / "warnings",
            ),
        )
        lineage_cols = {name: col(name) for name in ("run_id", "model_version")}
        manifest = manifest_json_agg(
            "artifact", sha2("content", 256), **lineage_cols
        ).alias("content")
        path = concat_ws("/", "target_folder", lit(MANIFEST)).alias("path")
        write_files(
            artifacts.groupBy("target_folder", *lineage_cols).agg(path, manifest),
            destination,
        )
    else:
        log.info("no target is configured, so no artifact is written")
    return artifacts.select(
        *key_cols,
        exists.alias("is_published"),
        length("content").cast("long").alias("size_bytes"),
    )
