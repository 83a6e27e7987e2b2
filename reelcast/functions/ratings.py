"""Column expressions for engagement labels and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, when

from reelcast.config import ENGAGEMENT_THRESHOLD


def engagement(threshold: int = ENGAGEMENT_THRESHOLD) -> Column:
    """Return 1 if ``rating`` is at least ``threshold``, else 0. Null ratings are labelled 0."""
    return when(col("rating") >= threshold, 1).otherwise(0)


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def prediction(probability: Column) -> Column:
    """Return 1 if ``probability`` exceeds 0.5, else 0. A null probability yields null."""
    return (probability > 0.5).cast("int")
