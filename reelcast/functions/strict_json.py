"""Strict JSON parsing with built-in functions. Malformed input is rejected rather than repaired.

``from_json`` alone is too permissive: it ignores trailing content and coerces any value to a string.
To distinguish the types, every string ``"x"`` is first rewritten as ``":x"`` and every number ``25`` as ``"25:"``.
These type-tagged (``marked``) values retain their JSON type when read as text, and numbers keep full precision.
"""

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reelcast.functions.columns import regex_fullmatch, named_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|([-0-9][-+.0-9eE]*+)'
_TAGGED_NUMBER = r"-?([0-9]++)\.?([0-9]*+)[eE]?([-+0-9]*+):"


class JsonType(NamedTuple):
    """A JSON type. ``plain`` is a regex for its canonical form; ``read`` parses a tagged value or returns null."""

    spark_type: DataType
    plain: str
    read: Callable[[Column], Column]


def _read_string(marked: Column) -> Column:
    return when(marked.startswith(":"), substr(marked, lit(2)))


def _read_strings(marked: Column) -> Column:
    elements = transform(from_json(marked, "array<string>"), _read_string)
    return when(marked.startswith("[") & forall(elements, isnotnull), elements)


def _read_integer(marked: Column) -> Column:
    integer_part, fraction, exponent = (
        regexp_extract(marked, _TAGGED_NUMBER, group) for group in (1, 2, 3)
    )
    n_significant = length(rtrim(concat(integer_part, fraction), lit("0")))
    is_integral = n_significant - length(integer_part) <= zeroifnull(
        exponent.try_cast("double")
    )
    number = rtrim(marked, lit(":")).try_cast("decimal(19, 0)")
    return (
        when(
            regex_fullmatch(marked, ":-?[0-9]++|-?[0-9]++:"),
            trim(marked, lit(":")).try_cast("bigint"),
        )
        .when(~regex_fullmatch(marked, _TAGGED_NUMBER), None)
        .when(n_significant == 0, 0)
        .when(is_integral, number.try_cast("bigint"))
    )


# An integer must fit in 64 bits and be either an integral number (25, 25.0, 2.5e1) or a string of digits ("25").
INTEGER = JsonType(LongType(), "-?(?:0|[1-9][0-9]{0,17})", _read_integer)
STRING = JsonType(StringType(), _PLAIN_STRING, _read_string)
STRINGS = JsonType(
    ArrayType(StringType()),
    rf"\[(?:{_PLAIN_STRING}(?:, ?{_PLAIN_STRING})*+)?\]",
    _read_strings,
)


def _is_plain_object(text: Column, members: Mapping[str, JsonType]) -> Column:
    """Check whether ``text`` is a single-line object with only known members, each in its type's canonical form."""
    member_pattern = "|".join(
        f'"{re.escape(name)}": ?{json_type.plain}'
        for name, json_type in members.items()
    )
    return regex_fullmatch(
        text, rf"\{{(?:{member_pattern})(?:, ?(?:{member_pattern}))*+\}}"
    )


def _is_valid_object(text: Column) -> Column:
    """Check whether ``text`` is strict JSON containing exactly one object.

    The text is wrapped in an array that ends with a sentinel derived from its hash. The sentinel is parsed as the
    second element only if the object is well-formed and has no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"__seal":"'), sentinel, lit('"}]'))
    second_element = get(
        from_json(wrapped, "array<struct<__seal: string>>", _STRICT_JSON_OPTIONS), 1
    )
    return text.rlike(r"\A\s*\{") & (second_element["__seal"] == sentinel)


def _parse_typed_members(text: Column, members: Mapping[str, JsonType]) -> Column:
    """Parse a well-formed object's members from tagged values. ``transform`` lets all members share one parse."""

    def read_members(marked: Column) -> Column:
        return named_struct(
            **{
                name: json_type.read(marked[f":{name}"])
                for name, json_type in members.items()
            }
        )

    schema = StructType([StructField(f":{name}", StringType()) for name in members])
    parsed = from_json(regexp_replace(text, _STRING_OR_NUMBER, '"$2:$1"'), schema)
    return get(transform(array(parsed), read_members), 0)


def parse_object(text: Column, members: Mapping[str, JsonType]) -> Column:
    """Parse ``text`` into a struct of typed ``members``, or null unless it is exactly one strict JSON object.

    Missing or mistyped members are null. Unknown members are ignored, and duplicate keys use the last value.
    Nearly all input is in canonical form and takes a fast path that is several times cheaper than type checking.
    """
    parsed = from_json(
        text,
        StructType(
            [
                StructField(name, json_type.spark_type)
                for name, json_type in members.items()
            ]
        ),
    )
    return when(_is_plain_object(text, members), parsed).when(
        _is_valid_object(text), _parse_typed_members(text, members)
    )
