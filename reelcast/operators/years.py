"""Release year statistics: the median for imputation, and the mean and scale for standardisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from reelcast.functions.columns import literal_array, total
from reelcast.functions.movies import date_status, release_year

# Years are centred on this value before summing, which keeps the sums small enough to be exact.
_PIVOT_YEAR = 2000


def parse_movie_years(movies: DataFrame) -> DataFrame:
    """Return each movie's ``release_date`` with its parsed ``release_year`` and ``date_status``."""
    parsed = movies.select(
        "movie_id", "release_date", release_year().alias("release_year")
    )
    return parsed.withColumn("date_status", date_status(col("release_year")))


def year_statistics(
    df: DataFrame, group_cols: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Compute the exact median of ``release_year``, and its mean and scale after median imputation.

    The scale is the population standard deviation, or 1 if that is 0. ``n_rows`` counts all rows and ``n_filled``
    those with a null year. Rows are pre-aggregated by year, so the median uses at most 10,000 values per group.
    """
    n = col("n")
    offset = col("release_year") - _PIVOT_YEAR
    counts = df.groupBy(*group_cols, "release_year").agg(F.sum(lit(weight)).alias("n"))
    sums = counts.groupBy(*group_cols).agg(
        total(n).alias("n_rows"),
        total(when(offset.isNull(), n)).alias("n_filled"),
        count("release_year").alias("n_years"),
        percentile("release_year", 0.5, n).alias("median_year"),
        F.sum(n * offset).alias("offsets"),
        F.sum(n * offset * offset).alias("squares"),
    )
    n_rows = col("n_rows")
    n_filled = col("n_filled")
    n_years = col("n_years")
    median_offset = col("median_year") - _PIVOT_YEAR
    mean = try_divide(col("offsets") + n_filled * median_offset, n_rows)
    variance = (
        try_divide(col("squares") + n_filled * median_offset * median_offset, n_rows)
        - mean * mean
    )
    scale = when((n_years > 1) & (variance > 0), sqrt(variance)).when(n_years > 0, 1.0)
    scaler_cols = {"year_mean": mean + _PIVOT_YEAR, "year_scale": scale}
    return sums.withColumns(scaler_cols).select(
        *group_cols, "n_rows", "n_filled", "median_year", *scaler_cols
    )


def out_of_fold_year_statistics(
    df: DataFrame, folds: Sequence[int], weight: Column | int = 1
) -> DataFrame:
    """Compute ``year_statistics`` for each ``held_out`` fold in ``folds``, over the rows of every other ``part``."""
    counts = df.groupBy("part", "release_year").agg(
        F.sum(lit(weight)).alias("n_in_part")
    )
    out_of_fold = counts.withColumn(
        "held_out", explode(literal_array(folds, "int"))
    ).filter("part != held_out")
    return year_statistics(out_of_fold, ["held_out"], col("n_in_part"))


def imputed_year(median_year: float | None) -> Column:
    return coalesce("release_year", lit(median_year))


def impute_years(df: DataFrame, median_year: float | None) -> DataFrame:
    """Impute missing years with the median. If there is no median, no row is complete and the result is empty."""
    return (
        df.limit(0)
        if median_year is None
        else df.withColumn("release_year", imputed_year(median_year))
    )
