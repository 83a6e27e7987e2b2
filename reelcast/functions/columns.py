"""General-purpose additions to ``pyspark.sql.functions``."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    from_json,
    inline,
    lit,
    when,
    zeroifnull,
)


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array from JSON-serializable values. It is sent as one literal and is typed even if empty."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def named_struct(**fields: object) -> Column:
    """Build a struct from named fields, each a column or a literal."""
    return F.named_struct(*(lit(part) for field in fields.items() for part in field))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return inline(array(*structs))


def switch(column: Column, cases: Mapping[object, object]) -> Column:
    """Map each value of ``column`` to its column or literal in ``cases``, or to null if there is no match."""
    return coalesce(*(when(column == value, result) for value, result in cases.items()))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return zeroifnull(F.sum(column))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def regex_fullmatch(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")
