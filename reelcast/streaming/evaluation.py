"""Streaming evaluation of runs from their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.functions.metrics import SCORES
from reelcast.operators.evaluation import evaluate, get_scored_rows
from reelcast.sources.sinks import output_folder
from reelcast.sources.tables import stream_table
from reelcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, upsert_aggregates


def stream_weighted_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert metrics for each run and fold into ``fold_metrics``, treating a simple holdout split as fold 0.

    The state is four confusion matrix counts per fold, so metrics are cumulative rather than averaged over batches.
    """
    predictions = get_scored_rows(
        stream_table(spark, data_dir, "holdout_predictions", pace.files_per_batch)
    )
    key_cols = ["run_id", "fold"]
    metrics = evaluate(predictions.fillna({"fold": 0}), key_cols).select(
        *key_cols, "n_rows", *SCORES
    )
    return upsert_aggregates(
        metrics, key_cols, output_folder(spark, output_dir) / "fold_metrics", pace
    )
