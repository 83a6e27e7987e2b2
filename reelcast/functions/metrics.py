"""Classification metrics computed from a binary confusion matrix."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, log, try_divide, when, zeroifnull

from reelcast.functions.columns import total

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}

# Maps each metric column to its name in the run log.
LOGGED_SCORES = {
    "accuracy": "accuracy",
    "precision_score": "precision",
    "recall_score": "recall_score",
    "f1_score": "f1_score",
}
SCORES = tuple(LOGGED_SCORES)


def confusion_matrix_aggs(weight: Column | int = 1) -> list[Column]:
    """Return aggregates that count rows by ``engagement`` and ``prediction``, weighting each row by ``weight``."""
    actual = col("engagement")
    predicted = col("prediction")
    return [
        total(
            when((actual == true_label) & (predicted == predicted_label), weight)
        ).alias(name)
        for name, (true_label, predicted_label) in CONFUSION_CELLS.items()
    ]


def weighted_scores() -> dict[str, Column]:
    """Return ``n_rows``, accuracy, and support-weighted precision, recall and F1.

    A per-class metric is 0 when its denominator is 0. Support-weighted recall equals accuracy.
    """
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    n_positive = tp + fn
    n_negative = tn + fp
    n_errors = fp + fn
    n_rows = n_positive + n_negative

    def weighted_average(pos_score: Column, neg_score: Column) -> Column:
        return try_divide(
            n_positive * zeroifnull(pos_score) + n_negative * zeroifnull(neg_score),
            n_rows,
        )

    accuracy = try_divide(tp + tn, n_rows)
    return {
        "n_rows": n_rows,
        "accuracy": accuracy,
        "precision_score": weighted_average(
            try_divide(tp, tp + fp), try_divide(tn, tn + fn)
        ),
        "recall_score": accuracy,
        "f1_score": weighted_average(
            try_divide(tp, tp + n_errors / 2), try_divide(tn, tn + n_errors / 2)
        ),
    }


def log_loss() -> Column:
    """Return the per-row negative log probability of the true label, clipped to stay finite."""
    probability = col("probability")
    true_label_probability = when(col("engagement") == 1, probability).otherwise(
        1 - probability
    )
    return -log(greatest(true_label_probability, lit(1e-300)))
