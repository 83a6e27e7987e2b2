"""Tests that training avoids redundant work, which would dominate runtime on large tables."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from reelcast.config import FOREST
from reelcast.models import trees
from reelcast.models.encoder import Encoder
from reelcast.models.patterns import count_patterns
from reelcast.operators import features
from reelcast.plans.training import run_named_experiments, train_both_models
from reelcast.sources.tables import read_dataset
from tests.support import collect_sorted_rows

FAST_TRAINING_PARAMS = {FOREST: {"n_estimators": 4, "max_depth": 3}}


def record_calls(monkeypatch, target, attr_name: str) -> list[tuple]:
    """Patch a function with a spy and return a list that collects each call's arguments and result."""
    calls, original = [], getattr(target, attr_name)

    def spy(*args):
        calls.append((*args, original(*args)))
        return calls[-1][-1]

    monkeypatch.setattr(target, attr_name, spy)
    return calls


def test_experiments_share_one_join_and_match_standalone_metrics(
    spark, awkward, monkeypatch
):
    standalone_df = train_both_models(
        spark, awkward, params=FAST_TRAINING_PARAMS, threshold=5
    )
    join_calls = record_calls(monkeypatch, features, "encoded_ratings")
    experiment_df = run_named_experiments(
        spark, awkward, params=FAST_TRAINING_PARAMS
    ).filter("threshold = 5")
    common_columns = [
        name for name in standalone_df.columns if name in experiment_df.columns
    ]
    assert len(join_calls) == 1
    assert collect_sorted_rows(
        experiment_df.select(common_columns)
    ) == collect_sorted_rows(standalone_df.select(common_columns))


def test_encoded_ratings_uses_shuffled_hash_joins_without_sorting(
    spark, tiny, no_broadcast, capsys
):
    ratings_df, movies_df, users_df = read_dataset(spark, tiny)
    features.encoded_ratings(
        ratings_df, movies_df, users_df, Encoder.fit(users_df)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def test_similar_patterns_are_stored_contiguously(spark):
    features_df = spark.range(20_000).selectExpr(
        "0 AS part",
        "0 AS engagement",
        "if(id % 2 = 0, '01', '10') AS genre_flags",
        "3 AS gender_feature",
        "int(id div 2 % 10 + 4) AS age_feature",
        "int(id div 20 % 10 + 14) AS occupation_feature",
        "double(id div 200 + 1920) AS release_year",
    )
    patterns = count_patterns(features_df, 20_000).drop("release_year").collect()
    assert len(patterns) == 20_000 and len(list(groupby(patterns))) < 210
