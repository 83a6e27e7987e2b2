"""Reconcile each delivery's declared totals and lookup tables with its data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    max_by,
    when,
    zeroifnull,
)

from reelcast.functions.columns import named_struct, explode_structs
from reelcast.functions.movies import GENRE_COLUMNS, has_genre
from reelcast.operators.deliveries import (
    data_folders,
    parse_valid_rows,
    filter_to_data_folders,
)
from reelcast.sources.layouts import (
    GENRE_FILE,
    MOVIE_FILE,
    OCCUPATION_FILE,
    RATING_FILE,
    TOTALS_FILE,
    USER_FILE,
)


def reconcile_declared_totals(files: DataFrame) -> DataFrame:
    """Compare each delivery's last declared user, item and rating totals with the counts in its rating file."""
    data_files = filter_to_data_folders(files)
    join_keys = ["delivery_id", "noun"]
    count_exprs = {
        "users": count_distinct("user_id"),
        "items": count_distinct("movie_id"),
        "ratings": count("*"),
    }
    by_delivery = parse_valid_rows(data_files, RATING_FILE).groupBy("delivery_id")
    actual_df = by_delivery.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    declared_df = (
        parse_valid_rows(data_files, TOTALS_FILE)
        .groupBy(join_keys)
        .agg(max_by("declared", "line_no").alias("declared"))
    )

    declared = col("declared")
    actual = zeroifnull("actual")
    status = (
        when(declared.isNull(), "undeclared")
        .when(declared == actual, "match")
        .otherwise("mismatch")
    )
    return (
        data_folders(files)
        .join(actual_df, "delivery_id", "left")
        .unpivot("delivery_id", list(count_exprs), "noun", "actual")
        .join(declared_df, join_keys, "left")
        .select(*join_keys, declared, actual.alias("actual"), status.alias("status"))
    )


def occupation_coverage(files: DataFrame) -> DataFrame:
    """Return each occupation that a delivery lists or uses, with an ``is_listed`` flag and its distinct user count."""
    data_files = filter_to_data_folders(files)
    is_listed = bool_or(col("file_name") == OCCUPATION_FILE)
    return (
        parse_valid_rows(data_files, OCCUPATION_FILE)
        .unionByName(parse_valid_rows(data_files, USER_FILE), allowMissingColumns=True)
        .filter("occupation IS NOT NULL")
        .groupBy("delivery_id", "occupation")
        .agg(is_listed.alias("is_listed"), count_distinct("user_id").alias("n_users"))
    )


def genre_coverage(files: DataFrame) -> DataFrame:
    """Return the name listed in the genre file and the distinct movie count for each delivery and genre flag."""
    data_files = filter_to_data_folders(files)
    join_keys = ["delivery_id", "flag_no"]
    genres = dict(enumerate(GENRE_COLUMNS, 1))
    latest_name = max_by("listed_name", "line_no").alias("listed_name")
    active_flags = array_remove(
        array(*(when(has_genre(genre), i).otherwise(0) for i, genre in genres.items())),
        0,
    )
    movie_flags_df = parse_valid_rows(data_files, MOVIE_FILE).select(
        "delivery_id", "movie_id", explode(active_flags).alias("flag_no")
    )
    return (
        data_folders(files)
        .select(
            "delivery_id",
            explode_structs(
                named_struct(flag_no=i, genre=genre) for i, genre in genres.items()
            ),
        )
        .join(
            parse_valid_rows(data_files, GENRE_FILE)
            .groupBy(join_keys)
            .agg(latest_name),
            join_keys,
            "left",
        )
        .join(
            movie_flags_df.groupBy(join_keys).agg(
                count_distinct("movie_id").alias("n_movies")
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "genre",
            "listed_name",
            equal_null("listed_name", "genre").alias("is_same"),
            "n_movies"
        )
        .fillna({"n_movies": 0})
    )
