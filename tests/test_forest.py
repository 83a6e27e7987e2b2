"""Tests for the distributed random forest: holdout error against reference models, edge cases and sampling."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from reelcast.models import patterns, trees
from reelcast.models.bootstrap import Bootstrap, generate_sample_keys
from reelcast.plans.features import build_feature_table, read_feature_vectors
from reelcast.plans.training import train_random_forest
from tests import textbook
from tests.support import movie, write_tables

SMALL_FOREST_PARAMS = {"n_estimators": 6, "max_depth": 4}


def mean_squared_error(probabilities, labels) -> float:
    return np.mean((probabilities - labels) ** 2)


def test_default_forest_matches_reference_implementation(spark, small_data):
    predictions_pdf = (
        train_random_forest(spark, small_data).orderBy("line_no").toPandas()
    )
    matrix = textbook.load_matrix(small_data)
    is_test = predictions_pdf.is_test.to_numpy()
    y_train = matrix.label[~is_test]
    y_test = matrix.label[is_test]
    expected = textbook.predict_forest_probabilities(
        matrix.features[~is_test], y_train, matrix.features[is_test], 200
    )
    probabilities = predictions_pdf.probability.to_numpy()[is_test]

    assert predictions_pdf.line_no.tolist() == matrix.line_no.tolist()
    assert (predictions_pdf.prediction == (predictions_pdf.probability > 0.5)).all()
    assert np.abs(probabilities - expected).mean() < 0.02
    assert mean_squared_error(probabilities, y_test) == pytest.approx(
        mean_squared_error(expected, y_test), abs=0.002
    )
    assert mean_squared_error(probabilities, y_test) < mean_squared_error(
        y_train.mean(), y_test
    )
    assert (
        predictions_pdf.probability.groupby([row.tobytes() for row in matrix.features])
        .nunique()
        .max()
        == 1
    )


def test_holdout_error_matches_mllib(spark, medium_data, output):
    predictions_df = train_random_forest(
        spark, medium_data, params={"n_estimators": 40, "max_depth": 8}
    )
    build_feature_table(spark, medium_data, str(output))
    vectors_df = read_feature_vectors(spark, str(output)).join(
        predictions_df.select("line_no", "is_test"), "line_no"
    )
    estimator = RandomForestClassifier(
        labelCol="engagement", numTrees=40, maxDepth=8, minInstancesPerNode=5, seed=1
    )
    mllib_predictions_df = estimator.fit(vectors_df.where("NOT is_test")).transform(
        vectors_df
    )

    def compute_holdout_mse(df, probability) -> float:
        return (
            df.where("is_test")
            .agg(avg((probability - col("engagement")) ** 2))
            .first()[0]
        )

    expected = compute_holdout_mse(
        mllib_predictions_df, vector_to_array("probability")[1]
    )
    assert compute_holdout_mse(predictions_df, col("probability")) == pytest.approx(
        expected, abs=0.003
    )


def test_small_pattern_table_is_partitioned_across_cores(spark, medium_data):
    features_df = build_feature_table(spark, medium_data).withColumn("part", lit(0))
    pattern_counts_df = patterns.count_patterns(features_df, features_df.count())
    assert pattern_counts_df.rdd.getNumPartitions() >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert pattern_counts_df.agg(F.sum("n")).first()[0] == features_df.count()


def test_constant_label_and_features_yield_constant_predictions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies=[movie(1, "1-Jan-1999")],
        users=[(1,)],
        ratings=[(line_no, 1, 1, 5, 0) for line_no in range(100)],
    )
    assert {
        row.probability
        for row in train_random_forest(
            spark, data_dir, params=SMALL_FOREST_PARAMS
        ).collect()
    } == {1.0}


@pytest.mark.parametrize("size", [0, 1, 7, 64, 65, 1000, 10**9])
def test_bootstrap_draw_counts_have_poisson_mean_and_variance(size):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 50_000)
    bootstrap = Bootstrap(hashes, np.full(50_000, size), generate_sample_keys(42, 2))
    (first_counts, distinct_counts), (second_counts, _) = bootstrap.draws(
        0
    ), bootstrap.draws(1)

    assert first_counts.mean() == pytest.approx(
        size, rel=0.02
    ) and first_counts.var() == pytest.approx(size, rel=0.05)
    assert abs(np.mean((first_counts - size) * (second_counts - size))) <= 0.03 * size
    assert (
        distinct_counts.mean() == pytest.approx(size * (1 - 1 / math.e), rel=0.02)
        and (distinct_counts <= first_counts).all()
    )
    assert len(np.unique(first_counts)) > min(6 * math.sqrt(size), 30_000)


def test_single_row_draw_counts_follow_poisson_distribution_including_tail():
    hashes = np.arange(2_000_000)
    draw_counts, _ = Bootstrap(
        hashes, np.ones_like(hashes), generate_sample_keys(42, 1)
    ).draws(0)
    expected = np.array(
        [len(hashes) / math.e / math.factorial(n_draws) for n_draws in range(9)]
    )
    assert (
        np.abs(np.bincount(draw_counts.astype(int))[:9] - expected)
        < 4 * np.sqrt(expected)
    ).all()
