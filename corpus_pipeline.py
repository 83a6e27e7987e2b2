"""Build training data from raw documents: language identification, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output, and the data directory. Every stage except the last preserves
its input columns, including any extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from reelcast.frames import spread
from reelcast.llm import tokenization
from reelcast.llm.language_id import drop_unidentified, fit_centroids
from reelcast.llm.mixing import mix_sources, assign_cyclic_weights
from reelcast.llm.near_duplicates import drop_near_duplicates
from reelcast.llm.piece_model import PieceModel
from reelcast.llm.queries import SOURCE_WEIGHTS
from reelcast.llm.repeated_spans import remove_repeated_spans
from reelcast.llm.words import word_count
from reelcast.sources.scratch import workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or is far from every language centroid.

    Centroids are fitted on the labelled rows. The same filter applies to labelled and unlabelled rows.
    """
    docs = spread(docs, "doc_id")
    return drop_unidentified(docs, fit_centroids(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the lowest id in each group.

    Duplicate rows are reduced to one. Rows with no words or no id never match and are retained.
    """
    return drop_near_duplicates(spread(docs, "doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that occurred earlier and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty. Null texts and rows without an id are unchanged.
    """
    return remove_repeated_spans(spread(docs, "doc_id")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that word counts per source match the cyclically assigned weights 5, 2, 1.

    Rows are dropped or repeated up to three times. The null source sorts last, and null text counts as zero words.
    """
    return mix_sources(
        docs, word_count("text"), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates.

    Returns ``doc_id``, ``lang``, ``source``, ``token_ids`` (little-endian uint32), ``n_tokens`` and ``round_trips``,
    which is true if the ids decode to the original text. Null text is treated as empty.
    """
    round_trip = tokenization.round_trip("text", PieceModel.load(spark))
    return spread(docs, "doc_id").select(
        *("doc_id", "lang", "source"),
        round_trip["ids"].alias("token_ids"),
        tokenization.id_count(round_trip["ids"]).alias("n_tokens"),
        (round_trip["decoded"] == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with workspace(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with workspace(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize_result(last_stage(spark, docs, sf_dir))
