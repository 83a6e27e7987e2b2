"""Fit a separate logistic regression model for each delivery, in parallel.

Most deliveries are small enough to be fitted entirely within one task. Larger deliveries are split into slices
and take their Newton steps together, using two-stage aggregation: the first stage computes partial sums per
slice, and the second merges them per delivery and updates the weights.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    count,
    get,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelcast.config import LogisticParams
from reelcast.models.encoder import FEATURE_COLUMNS
from reelcast.models.logistic import Problem, Solution, loss_sums
from reelcast.models.patterns import PATTERNS_PER_BLOCK
from reelcast.operators.joins import lookup_join
from reelcast.sources.scratch import stage

MAX_ROWS_PER_SLICE = 250_000

_SEARCH_VECTORS = ("gradient", "curvature", "residual", "direction")
_SOLUTION_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "weights": pa.list_(pa.float64()),
        "last_step": pa.list_(pa.float64()),
        "objective": pa.float64(),
        "n_iterations": pa.int32(),
        "converged": pa.bool_(),
        **dict.fromkeys(_SEARCH_VECTORS, pa.list_(pa.float64())),
    }
)
_SLICE_SUMS_SCHEMA = pa.schema(
    {"delivery_id": pa.int64(), "sums": pa.list_(pa.float64())}
)


def _solution_row(delivery_id: int, solution: Solution) -> pa.Table:
    return pa.Table.from_pylist(
        [{"delivery_id": delivery_id, **vars(solution)}], _SOLUTION_SCHEMA
    )


def _compute_loss_sums(
    patterns: pa.Table, weights: ArrayLike, direction: ArrayLike, params: LogisticParams
) -> np.ndarray:
    problem = Problem(
        None,
        patterns["year_mean"][0].as_py(),
        patterns["year_scale"][0].as_py(),
        params,
    )
    loss_args = problem, np.asarray(weights), np.asarray(direction)
    return sum(
        loss_sums(block, *loss_args)
        for block in patterns.to_batches(PATTERNS_PER_BLOCK)
    )


def _fit_in_single_task(patterns: DataFrame, params: LogisticParams) -> DataFrame:
    def fit_delivery(delivery: pa.Table) -> pa.Table:
        solution = Solution.start(delivery["n_features"][0].as_py())
        while not solution.is_done(params):
            solution.advance(
                _compute_loss_sums(
                    delivery, solution.weights, solution.direction, params
                ),
                params,
            )
        return _solution_row(delivery["delivery_id"][0].as_py(), solution)

    # Fitting is CPU-intensive even on small inputs, so fix the partition count instead of basing it on data size.
    n_partitions = int(patterns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_delivery = patterns.repartition(n_partitions, "delivery_id").groupBy(
        "delivery_id"
    )
    return by_delivery.applyInArrow(fit_delivery, from_arrow_schema(_SOLUTION_SCHEMA))


def _run_solver_pass(
    patterns: DataFrame, slices: DataFrame, solutions: DataFrame, params: LogisticParams
) -> DataFrame:
    """Run one solver pass for each of ``solutions``. Finished deliveries have no matching solution and are skipped."""

    def sum_slice(slice_patterns: pa.Table, solver_state: pa.Table) -> pa.Table:
        sums = [
            {
                "delivery_id": row["delivery_id"],
                "sums": _compute_loss_sums(
                    slice_patterns, row["weights"], row["direction"], params
                ),
            }
            for row in solver_state.to_pylist()
        ]
        return pa.Table.from_pylist(sums, _SLICE_SUMS_SCHEMA)

    def update_solution(slice_sums: pa.Table, solver_state: pa.Table) -> pa.Table:
        (row,) = solver_state.drop_columns("delivery_id").to_pylist()
        solution = Solution(
            *(
                np.array(value) if isinstance(value, list) else value
                for value in row.values()
            )
        )
        solution.advance(
            sum(sums.values.to_numpy() for sums in slice_sums["sums"]), params
        )
        return _solution_row(solver_state["delivery_id"][0].as_py(), solution)

    slice_key = ["delivery_id", "slice_no"]
    weights = slices.join(
        solutions.select("delivery_id", "weights", "direction"), "delivery_id"
    )
    sums = (
        patterns.groupBy(slice_key)
        .cogroup(weights.groupBy(slice_key))
        .applyInArrow(sum_slice, from_arrow_schema(_SLICE_SUMS_SCHEMA))
    )
    by_delivery = sums.groupBy("delivery_id").cogroup(solutions.groupBy("delivery_id"))
    return stage(
        by_delivery.applyInArrow(update_solution, from_arrow_schema(_SOLUTION_SCHEMA))
    )


def _fit_in_slices(
    patterns: DataFrame, deliveries: DataFrame, params: LogisticParams
) -> DataFrame:
    sliced_patterns = stage(
        patterns.withColumn("slice_no", pmod(xxhash64(*FEATURE_COLUMNS), "n_slices"))
    )
    slices = stage(sliced_patterns.select("delivery_id", "slice_no").distinct())
    zeros = array_repeat(lit(0.0), col("n_features") + 1)
    initial_state = {
        "weights": zeros,
        "last_step": zeros,
        "objective": np.inf,
        "n_iterations": 0,
        "converged": False,
    }
    initial_state |= dict.fromkeys(_SEARCH_VECTORS, array().cast("array<double>"))
    unfinished = deliveries.select(
        "delivery_id",
        *(lit(value).alias(name) for name, value in initial_state.items()),
    )
    finished = unfinished.limit(0)
    is_done = col("converged") | (col("n_iterations") >= params.max_iter)
    while not unfinished.isEmpty():
        updated = _run_solver_pass(sliced_patterns, slices, unfinished, params)
        finished = finished.union(updated.where(is_done))
        unfinished = updated.where(~is_done)
    return finished


def fit_per_delivery(
    df: DataFrame, deliveries: DataFrame, params: LogisticParams
) -> DataFrame:
    """Fit a model for each row of ``deliveries``, which must provide ``n_rows``, ``n_features`` and the scaler.

    Return ``deliveries`` with added columns: ``intercept``, ``weights``, the final ``objective`` and mean ``log_loss``,
    ``n_iterations`` and ``converged``.
    """
    deliveries_with_slices = deliveries.withColumn(
        "n_slices", ceil(col("n_rows") / MAX_ROWS_PER_SLICE)
    )
    settings = deliveries_with_slices.select(
        "delivery_id", "n_features", "year_mean", "year_scale", "n_slices"
    )
    pattern_counts = df.groupBy("delivery_id", "engagement", *FEATURE_COLUMNS).agg(
        count("*").alias("n")
    )
    patterns = lookup_join(pattern_counts, settings, ["delivery_id"], keys_from=df)

    solutions = _fit_in_single_task(patterns.where("n_slices = 1"), params)
    is_large = col("n_slices") > 1
    if not settings.where(is_large).isEmpty():
        solutions = solutions.union(
            _fit_in_slices(patterns.where(is_large), settings.where(is_large), params)
        )

    l2_penalty = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + weight * weight / 2
    )
    model_columns = {
        "intercept": get("weights", 0),
        "weights": F.slice("weights", 2, col("n_features")),
        "log_loss": (col("objective") - l2_penalty) / params.C / col("n_rows"),
    }
    return (
        deliveries.join(solutions, "delivery_id")
        .withColumns(model_columns)
        .drop("last_step", *_SEARCH_VECTORS)
    )
