"""Read ratings, movies and users from a dataset's three delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, decode, regexp_replace

from reelcast.errors import MalformedInputError, MissingInputError
from reelcast.operators.ranking import max_row_per_key, with_row_number_from_blocks
from reelcast.sources.delimited import ENCODING, fits, is_bad_line, parse_lines
from reelcast.sources.layouts import DATA_FOLDERS, LAYOUTS, RATING_FILE, TABLE_FILES
from reelcast.sources.manifests import read_manifest
from reelcast.sources.scratch import stage
from reelcast.sources.storage import Location


def find_data_folder(root: Location) -> Location:
    """Return the folder containing the ratings file: ``root`` or one of the known archive subfolders."""
    for folder in (root, *(root / name for name in DATA_FOLDERS)):
        if (folder / RATING_FILE).exists():
            return folder
    raise MissingInputError(
        f"found neither the tables nor a file {RATING_FILE} under {root}"
    )


def read_lines(file: Location) -> DataFrame:
    """Read a file of any size into ``line`` and ``line_no``. Spark reads it in blocks without shuffling the lines."""
    # The text source preserves the raw bytes, so they can be decoded after reading.
    line = regexp_replace(decode(col("value").cast("binary"), ENCODING), r"\r\z", "")
    lines_df = file.spark.read.text(file.path, lineSep="\n").select(
        line.alias("line"), "_metadata.file_block_start"
    )
    return with_row_number_from_blocks(
        lines_df, col("file_block_start"), "line_no"
    ).drop("file_block_start")


def read_delimited_table(root: Location, table_name: str) -> DataFrame:
    """Read ``ratings``, ``movies`` or ``users`` from its delimited file, raising an error on any malformed line.

    Movies and users are deduplicated by ID, keeping the last line, and those with a null ID are dropped. In a
    published folder, a file that is no longer listed in the manifest is treated as missing.
    """
    file = find_data_folder(root) / TABLE_FILES[table_name]
    manifest = read_manifest(file.parent)
    if not file.exists() or (manifest and file.name not in manifest["sha256"]):
        raise MissingInputError(f"{file} is missing")
    layout = LAYOUTS[file.name]
    lines_df = read_lines(file).withColumn("is_good", fits(layout))
    if bad_row := lines_df.filter(is_bad_line()).orderBy("line_no").first():
        raise MalformedInputError(
            f"line {bad_row.line_no} of {file} doesn't fit its layout: {bad_row.line!r}"
        )
    parsed_df = parse_lines(lines_df, layout)
    if table_name == "ratings":
        return parsed_df
    key_col = next(iter(layout.fields))
    return stage(
        max_row_per_key(parsed_df.dropna(subset=key_col), [key_col], ["line_no"]).drop(
            "line_no"
        )
    )
