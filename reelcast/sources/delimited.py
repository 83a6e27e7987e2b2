"""Split file contents into numbered lines, parse them into typed rows and report parse errors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    split,
    try_element_at,
    when,
)

from reelcast.functions.columns import literal_array, regex_fullmatch, switch
from reelcast.sources.layouts import INTEGER, LAYOUTS, RATING_LAYOUT, Layout

ENCODING = "ISO-8859-1"
LINES_PER_PIECE = 10_000

_INTEGER_OR_EMPTY = "(?:-?[0-9]{1,18})?"


def filter_by_file_name(files_df: DataFrame, *file_names: str) -> DataFrame:
    return files_df.filter(col("file_name").isin(*file_names))


def fits(layout: Layout) -> Column:
    """Return whether ``line`` is valid: it has the layout's field count and each integer field is an integer or empty."""
    patterns = (
        _INTEGER_OR_EMPTY if dtype == INTEGER else f"[^{layout.delimiter}]*+"
        for dtype in layout.fields.values()
    )
    return (col("line") != "") & regex_fullmatch(
        col("line"), layout.delimiter.join(patterns)
    )


def _by_layout(
    file_names: Sequence[str], build_expr: Callable[[Layout], Column | int]
) -> Column | int:
    """Return the expression for each row's layout, selected by its ``file_name``."""
    first_layout, *other_layouts = (LAYOUTS[name] for name in file_names)
    if all(layout is first_layout for layout in other_layouts):
        return build_expr(first_layout)
    return switch(
        col("file_name"), {name: build_expr(LAYOUTS[name]) for name in file_names}
    )


def explode_lines(files_df: DataFrame, *file_names: str) -> DataFrame:
    """Explode the named files to one row per line: ``line_no`` (1-based), ``line`` (no terminator) and ``is_good``.

    Each file is a single row regardless of size, and a few files hold much of the data. To avoid skew, files are split
    into chunks of whole lines and rebalanced before parsing. Empty lines are kept, and the end of each chunk
    produces one, so even an empty file has a line 1.
    """
    key_cols = files_df.drop("file_bytes").columns
    content = concat(decode("file_bytes", ENCODING), lit("\n"))
    split_content = regexp_extract_all(
        content, lit(rf"(?:[^\n]*+\n){{1,{LINES_PER_PIECE}}}+"), 0
    )
    chunks = when(length("file_bytes") < LINES_PER_PIECE, array(content)).otherwise(
        split_content
    )
    line_no = col("piece_no").cast("bigint") * LINES_PER_PIECE + col("place") + 1
    return (
        filter_by_file_name(files_df, *file_names)
        .select(*key_cols, posexplode(chunks).alias("piece_no", "piece"))
        .hint("rebalance")
        .select(
            *key_cols,
            "piece_no",
            posexplode(split("piece", r"\r?\n")).alias("place", "line"),
        )
        .select(
            *key_cols,
            line_no.alias("line_no"),
            "line",
            _by_layout(file_names, fits).alias("is_good"),
        )
    )


def is_bad_line() -> Column:
    """Return whether a row from ``explode_lines`` is malformed. Empty lines are neither valid nor malformed."""
    return ~col("is_good") & (col("line") != "")


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the valid lines, replacing ``line`` with the layout's typed columns. Empty fields become null."""
    raw_fields = col("texts")
    empty_string = lit("")
    parsed_cols = {
        name: nullif(get(raw_fields, index), empty_string).try_cast(dtype)
        for index, (name, dtype) in enumerate(layout.fields.items())
    }
    valid_df = lines_df.filter("is_good").drop("is_good")
    return (
        valid_df.withColumn("texts", split("line", layout.delimiter))
        .withColumns(parsed_cols)
        .drop("line", "texts")
    )


def _first_bad_integer(layout: Layout) -> Column:
    positions = literal_array(
        (
            pos
            for pos, dtype in enumerate(layout.fields.values(), 1)
            if dtype == INTEGER
        ),
        "int",
    )
    return get(
        F.filter(
            positions,
            lambda pos: ~regex_fullmatch(
                try_element_at("texts", pos), _INTEGER_OR_EMPTY
            ),
        ),
        0,
    )


def bad_lines(lines_df: DataFrame, *file_names: str) -> DataFrame:
    """Return the non-empty lines that don't match their file's layout.

    ``reason`` is ``field_count``, or else ``not_integer`` with the first invalid field's position in ``bad_field``.
    """
    has_all_fields = size("texts") == _by_layout(
        file_names, lambda layout: len(layout.fields)
    )
    error_cols = {
        "n_fields": size("texts"),
        "reason": when(has_all_fields, "not_integer").otherwise("field_count"),
        "bad_field": when(has_all_fields, _by_layout(file_names, _first_bad_integer)),
    }
    return (
        lines_df.filter(is_bad_line())
        .withColumn(
            "texts",
            _by_layout(file_names, lambda layout: split("line", layout.delimiter)),
        )
        .withColumns(error_cols)
        .withColumnRenamed("line", "raw_line")
        .drop("texts", "is_good")
    )


def format_rating_line() -> Column:
    """Format user ID, movie ID, rating and timestamp as a tab-separated line. Nulls become empty fields."""
    return concat_ws(
        "\t",
        *(
            coalesce(col(field).cast("string"), lit(""))
            for field in RATING_LAYOUT.fields
        ),
    )
