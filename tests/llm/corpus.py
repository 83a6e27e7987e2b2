"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelcast.frames import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "  edges and\ttabs\n",
    "no break here\x1cat\x85all",
    "École İstanbul STRAßE",
    "\x00 a\x00 a\x00\x00 a",
    "exactly8 exactly8x sixteen_byteslong sixteen_byteslon",
    "日本語のテキスト 😀 \U0010ffff",
    "12345 !?",
    "x" * 70_000,
]

# Column names that the operators use internally and that may also appear in an input DataFrame.
CONFLICTING_COLUMN_NAMES = (
    "block bucket budget component copies count digest draw family held_out kept label left part place "
    "rank rejected right row row_block salt score segment shard size source_key spans target text_hash weight"
).split()


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if fold_case
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from tuples in schema order. Missing trailing values become null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).repartition(n_partitions)


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA, n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
