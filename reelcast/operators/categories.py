"""Build lookup tables for the categorical user attributes: gender, age and occupation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count

from reelcast.functions.movies import GENRES
from reelcast.functions.users import (
    category_label,
    category_order,
    explode_user_categories,
)
from reelcast.operators.ranking import with_row_number, with_row_number_per_key
from reelcast.sources.scratch import stage


def _count_categories(users: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    categories_df = users.select(*group_cols, explode_user_categories())
    return categories_df.groupBy(*categories_df.columns).agg(
        count("*").alias("n_users")
    )


def category_dictionary(users: DataFrame) -> DataFrame:
    """Return each category with ``n_users`` and a 0-based index per attribute. Only distinct values are sorted."""
    indexed_df = with_row_number_per_key(
        _count_categories(users, []), "attribute_name", category_order(), "place"
    )
    category_no = (col("place") - 1).cast("int").alias("category_no")
    return indexed_df.select("attribute_name", category_no, "category", "n_users")


def build_feature_dictionaries(
    users: DataFrame, dataset_col: str | None = None
) -> DataFrame:
    """Assign each category a ``feature_no`` and ``feature_name``, independently per ``dataset_col`` value if given."""
    if dataset_col:
        indexed_df = with_row_number_per_key(
            _count_categories(users, [dataset_col]),
            dataset_col,
            category_order(),
            "feature_no",
        )
    else:
        indexed_df = with_row_number(
            _count_categories(users, []), category_order(), "feature_no"
        )
    feature_cols = {
        "feature_no": (col("feature_no") + len(GENRES)).cast("int"),
        "feature_name": concat_ws("_", "attribute_name", category_label()),
    }
    return stage(indexed_df.withColumns(feature_cols))
