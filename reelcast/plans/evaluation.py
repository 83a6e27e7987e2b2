"""Jobs that evaluate training runs from their stored holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelcast.functions.metrics import SCORES
from reelcast.operators import evaluation
from reelcast.sources.tables import read_table, read_tables


def _read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_scored_rows(
        read_table(spark, data_dir, "holdout_predictions")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix counts for each run.

    Rows whose prediction is neither 0 nor 1 are counted as ``n_unscored``, so the five counts sum to the run's total.
    """
    return evaluation.compute_confusion_counts(
        read_table(spark, data_dir, "holdout_predictions")
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall and F1, the same metrics that training logs.

    The last three are support-weighted averages over the two classes, so recall equals accuracy.
    """
    return evaluation.evaluate(_read_scored_rows(spark, data_dir), ["run_id"]).select(
        "run_id", "n_rows", *SCORES
    )


def fold_average_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of the per-fold metrics for each cross-validated run.

    ``min_f1`` and ``max_f1`` show the spread across folds. Rows with a null fold are excluded.
    """
    return evaluation.average_fold_scores(_read_scored_rows(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and F1 by gender, occupation and genre to identify underperforming segments.

    A row counts toward every genre of its movie. Null user attributes are grouped into the ``nan`` segment.
    """
    scores = evaluation.compute_segment_scores(
        _read_scored_rows(spark, data_dir),
        *read_tables(spark, data_dir, "movies", "users")
    )
    return scores.select(
        "run_id", "attribute_name", "segment", "n_rows", "accuracy", "f1_score"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at decision thresholds from 5% to 95% to help choose an alternative to the default 50%.

    A row is predicted engaged if its probability exceeds the threshold; the stored prediction is ignored.
    """
    scores = evaluation.sweep_thresholds(
        read_table(spark, data_dir, "holdout_predictions")
    )
    return scores.select(
        "run_id",
        "threshold_pct",
        "n_predicted",
        "true_positives",
        "accuracy",
        "f1_score",
    )
