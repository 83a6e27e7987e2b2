"""Prediction evaluation: confusion counts and support-weighted scores by run, fold, segment and threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, posexplode

from reelcast.config import ENGAGEMENT_THRESHOLD
from reelcast.functions.columns import literal_array
from reelcast.functions.metrics import (
    CONFUSION_CELLS,
    SCORES,
    confusion_matrix_aggs,
    weighted_scores,
)
from reelcast.functions.movies import genre_list, genre_string
from reelcast.functions.ratings import engagement
from reelcast.functions.users import category_label, explode_user_categories
from reelcast.operators.joins import lookup_join

SWEEP_PERCENTS = tuple(range(5, 100, 5))


def _is_scored() -> Column:
    return col("prediction").isin(0, 1)


def get_scored_rows(
    predictions: DataFrame, threshold: int = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Return the saved test rows with a prediction of 0 or 1, labelled from their true rating."""
    return predictions.filter(_is_scored()).withColumn(
        "engagement", engagement(threshold)
    )


def evaluate(
    df: DataFrame, group_cols: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute confusion counts, ``n_rows`` and the four scores per group from ``engagement`` and ``prediction``."""
    return (
        df.groupBy(*group_cols)
        .agg(*confusion_matrix_aggs(weight))
        .withColumns(weighted_scores())
    )


def compute_confusion_counts(
    predictions: DataFrame, threshold: int = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Compute the four confusion counts per run, plus ``n_unscored`` for rows without a prediction of 0 or 1."""
    by_run = predictions.withColumn("engagement", engagement(threshold)).groupBy(
        "run_id"
    )
    return by_run.agg(
        *confusion_matrix_aggs(),
        (count("*") - count_if(_is_scored())).alias("n_unscored"),
    )


def average_fold_scores(scored: DataFrame) -> DataFrame:
    """Compute each run's unweighted mean scores over its available folds, plus the minimum and maximum F1."""
    fold_scores = evaluate(scored.filter("fold IS NOT NULL"), ["run_id", "fold"])
    return fold_scores.groupBy("run_id").agg(
        count("*").alias("n_folds"),
        *(avg(score).alias(score) for score in SCORES),
        F.min("f1_score").alias("min_f1"),
        F.max("f1_score").alias("max_f1"),
    )


def compute_segment_scores(
    scored: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Score each run by gender, occupation and genre. Rows are aggregated first, so only counts are exploded."""
    attributes = ("gender", "occupation")
    count_aggs = confusion_matrix_aggs()
    by_user = (
        lookup_join(scored, users.select("user_id", *attributes), ["user_id"])
        .groupBy("run_id", *attributes)
        .agg(*count_aggs)
        .select("*", explode_user_categories(attributes))
        .withColumn("segment", category_label())
    )
    by_genre = (
        lookup_join(
            scored,
            movies.select("movie_id", genre_string().alias("genres")),
            ["movie_id"],
        )
        .groupBy("run_id", "genres")
        .agg(*count_aggs)
        .withColumns(
            {"attribute_name": lit("Genre"), "segment": explode(genre_list("genres"))}
        )
    )
    return (
        by_user.unionByName(by_genre, allowMissingColumns=True)
        .groupBy("run_id", "attribute_name", "segment")
        .agg(*(F.sum(name).alias(name) for name in CONFUSION_CELLS))
        .withColumns(weighted_scores())
    )


def sweep_thresholds(
    predictions: DataFrame,
    percents: Sequence[int] = SWEEP_PERCENTS,
    threshold: int = ENGAGEMENT_THRESHOLD,
) -> DataFrame:
    """Score each run at each probability threshold, predicting rows above the threshold as engaged.

    Rows are aggregated by the number of thresholds they exceed, so the sweep explodes counts rather than raw rows.
    """
    percents, probability = sorted(set(percents)), col("probability")
    n_passed = sum((probability > percent / 100).cast("int") for percent in percents)
    counts = (
        predictions.filter(probability.between(0, 1))
        .groupBy(
            "run_id",
            engagement(threshold).alias("engagement"),
            n_passed.alias("n_passed"),
        )
        .count()
        .select(
            "*",
            posexplode(literal_array(percents, "int")).alias("cut_no", "threshold_pct"),
        )
        .withColumn("prediction", (col("cut_no") < col("n_passed")).cast("int"))
    )
    scores = evaluate(counts, ["run_id", "threshold_pct"], col("count"))
    return scores.withColumn(
        "n_predicted", col("true_positives") + col("false_positives")
    )
