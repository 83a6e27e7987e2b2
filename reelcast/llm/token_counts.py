"""Find document boundaries and token counts in flat, unindexed token files.

Files are split into blocks that are scanned independently for the separator token. A prefix scan over per-block
summaries then gives each block the number of documents that ended before it and the end offset of the last one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from reelcast.functions.columns import floor_div, total
from reelcast.sources.scratch import stage
from reelcast.sources.storage import get_arrow_file_system

TOKENS_PER_BLOCK = 1 << 22
BLOCKS_PER_TASK = 32


def _scan(
    id_type: np.dtype, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add an ``ends`` column to each block, holding the file-relative token offset just past each separator."""
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            file_system, path = get_arrow_file_system(block["uri"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    block["size"] * id_type.itemsize, block["first"] * id_type.itemsize
                )
            ends = (
                np.flatnonzero(
                    np.frombuffer(content, id_type, block["size"]) == separator
                )
                + block["first"]
                + 1
            )
            yield batch.slice(row_idx, 1).append_column(
                "ends", pa.ListArray.from_arrays([0, len(ends)], ends)
            )


def _list_blocks(
    spark: SparkSession, path: str, bytes_per_token: int, tokens_per_block: int
) -> DataFrame:
    """List each block's file, ``first`` token offset and ``size``. The partition count scales with the block count."""
    binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_tokens = floor_div(col("length"), bytes_per_token).alias("file_tokens")
    files = binary_files.select(
        "path", col("_metadata.file_path").alias("uri"), file_tokens
    ).filter("file_tokens > 0")
    n_files, n_tokens = files.agg(count("*"), total("file_tokens")).first()
    n_partitions = max(
        (n_files + n_tokens // tokens_per_block) // BLOCKS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    offsets = sequence(
        lit(0).cast("bigint"),
        col("file_tokens") - 1,
        lit(tokens_per_block).cast("bigint"),
    )
    size = least(col("file_tokens") - col("first"), lit(tokens_per_block))
    return (
        files.withColumn("first", explode(offsets))
        .withColumn("size", size)
        .repartition(n_partitions, "path", "first")
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Count the tokens per document in the files under ``path``, which store token ids as NumPy dtype ``id_type``.

    Returns one row per document with the file's ``path``, ``doc_no`` (zero-based per file), ``start`` (token offset),
    ``n_tokens`` (including the separator) and ``is_terminated``. A document may span blocks, but not files.

    Consecutive separators produce an empty document of one token. Tokens after a file's last separator form an
    unterminated document, and an incomplete trailing token is ignored. Empty files and directories produce no rows.
    """
    id_type = np.dtype(id_type)
    if not np.iinfo(id_type).min <= separator <= np.iinfo(id_type).max:
        raise ValueError(f"the separator {separator} isn't an id of type {id_type}")
    blocks = _list_blocks(spark, path, id_type.itemsize, tokens_per_block)
    scan_schema = f"{blocks.schema.toDDL()}, ends array<bigint>"
    scanned = blocks.mapInArrow(partial(_scan, id_type, separator), scan_schema)
    scanned = stage(
        scanned.withColumns({"n_ends": F.size("ends"), "last_end": array_max("ends")})
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "path",
        "first",
        zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("docs_before"),
        zeroifnull(F.max("last_end").over(preceding_blocks)).alias("open_since"),
    )
    file_end = col("file_tokens")
    index_in_block = col("place")
    has_unterminated_doc = (col("first") + col("size") == file_end) & ~col(
        "last_end"
    ).eqNullSafe(file_end)
    ends = when(has_unterminated_doc, array_append("ends", file_end)).otherwise(
        col("ends")
    )
    starts = array_prepend("ends", col("open_since"))
    bounds = posexplode(arrays_zip(starts.alias("start"), ends.alias("end"))).alias(
        "place", "bounds"
    )
    documents = scanned.join(prefix_stats, ["path", "first"]).select(
        "path", "docs_before", "n_ends", bounds
    )
    return documents.filter(col("bounds.end").isNotNull()).select(
        "path",
        (col("docs_before") + index_in_block).alias("doc_no"),
        "bounds.start",
        (col("bounds.end") - col("bounds.start")).alias("n_tokens"),
        (index_in_block < col("n_ends")).alias("is_terminated"),
    )
