"""Column expressions for the user attributes that are one-hot encoded as features."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from reelcast.functions.columns import literal_array, named_struct, explode_structs

# Maps each user column to its feature name prefix, in feature order.
USER_ATTRIBUTES = {"gender": "Gender", "age": "Age", "occupation": "Occupation"}
NULL_CATEGORY = "nan"


def explode_user_categories(columns: Iterable[str] = USER_ATTRIBUTES) -> Column:
    """Unpivot user attributes into rows of ``attribute_name`` and ``category`` (the value cast to string)."""
    return explode_structs(
        named_struct(
            attribute_name=USER_ATTRIBUTES[name], category=col(name).cast("string")
        )
        for name in columns
    )


def category_label() -> Column:
    return coalesce("category", lit(NULL_CATEGORY))


def category_order() -> list[Column]:
    """Return the feature sort keys: attribute, then value (ages numerically, strings by code point, nulls last)."""
    attribute = col("attribute_name")
    category = col("category")
    age = when(attribute == USER_ATTRIBUTES["age"], category.try_cast("bigint"))
    attribute_position = array_position(
        literal_array(USER_ATTRIBUTES.values()), attribute
    )
    return [attribute_position, age.asc_nulls_last(), category.asc_nulls_last()]
