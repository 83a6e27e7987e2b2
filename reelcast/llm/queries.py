"""Corpus jobs. Each applies one operator with production settings to a full table in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from reelcast.llm import tokenization
from reelcast.llm.bit_sliced_search import top_inner_products
from reelcast.llm.chat import build_participant_examples
from reelcast.llm.collision_search import nearest_by_cosine
from reelcast.llm.documents import is_held_out, read_corpus_table, read_documents
from reelcast.llm.language_id import fit_centroids, identify_languages
from reelcast.llm.language_model import score_documents
from reelcast.llm.mixing import plan_mix, assign_cyclic_weights
from reelcast.llm.near_duplicates import NearDedupParams, group_near_duplicates
from reelcast.llm.piece_model import PieceModel
from reelcast.llm.repeated_spans import find_repeated_spans
from reelcast.llm.words import normalize_whitespace, word_count
from reelcast.sources.scratch import stage

SOURCE_WEIGHTS = (5, 2, 1)


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th embedding by inner product of the quantised vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10, scale=1024
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 approximate nearest neighbours of every 50th embedding by cosine similarity."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return token counts and checksums for validating a tokenized copy."""
    round_trip = tokenization.round_trip("text", PieceModel.load(spark, model_path))
    return read_documents(spark, data_dir).select(
        "doc_id",
        tokenization.id_count(round_trip["ids"]).alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds, and with a unigram baseline."""
    scores = score_documents(
        read_documents(spark, data_dir), is_training=~is_held_out(n_folds=7, fold=2)
    )
    held_out = (~col("is_training")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using centroids fitted with one of four folds held out."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out(n_folds=4, fold=2)
    )
    model = fit_centroids(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with a mask marking that participant's turns."""
    return build_participant_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a 3-word shingle Jaccard similarity of at least 0.85, and flag one per group to keep."""
    return group_near_duplicates(
        read_documents(spark, data_dir),
        NearDedupParams(shingle_words=3, similarity=0.85),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix, with source weights cycling through 5, 2, 1 and at most 3 copies per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    mix_plan = plan_mix(
        doc_sizes,
        col("size"),
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        share=1.0,
        max_repeats=3,
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span seen earlier, and return per-document word counts and a remaining-text checksum."""
    cleaned = find_repeated_spans(read_documents(spark, data_dir), min_words=20)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )
