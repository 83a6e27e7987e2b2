"""Helpers for reading corpus tables and joining per-document metadata back to the text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32

from reelcast.frames import spread
from reelcast.operators.joins import fits_broadcast


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC-32 of its id so other tools can reproduce the split."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def hint_hash_join(metadata: DataFrame) -> DataFrame:
    """Mark narrow per-document ``metadata`` as the build side of a hash join, to avoid sorting document text.

    If it is small enough it is broadcast, which also avoids shuffling the text.
    """
    return (
        broadcast(metadata)
        if fits_broadcast(metadata)
        else metadata.hint("shuffle_hash")
    )
