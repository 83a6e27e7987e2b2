"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as a unit vector of hashed, within-word character n-grams. Each language's training texts
are clustered with spherical k-means, so that different scripts, dialects or genres get separate centroids.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelcast.errors import SizeLimitExceededError
from reelcast.llm.batches import (
    as_bytes,
    make_batched_udf,
    pack_binary,
    find_run_starts,
    struct_array,
    unpack_binary,
)
from reelcast.llm.documents import hint_hash_join
from reelcast.operators.ranking import top_n_per_key
from reelcast.sources.scratch import stage, workspace

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
MAX_CENTROIDS = 2048

_HASH_FACTOR = np.uint32(0x9E3779B1)
_CLUSTERING_STEPS = 10
_SAMPLE_SALTS = 64
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class _GramCounter:
    """Character n-gram counter. ``letters`` maps letter code points to themselves and others to 0 (word boundary)."""

    letters: np.ndarray

    @classmethod
    def build(cls) -> "_GramCounter":
        codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        return cls(codepoints * np.strings.isalpha(codepoints.view("U1")))

    def count(self, texts: pa.Array) -> "_Vectors":
        lowercased = [
            " " + text.decode(errors="replace").lower() for text in as_bytes(texts)
        ]
        codepoints = np.frombuffer(
            "".join([*lowercased, " " * MAX_NGRAM_LENGTH]).encode("utf-32-le"),
            np.uint32,
        )
        codepoints = self.letters.take(codepoints)
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
            list(map(len, lowercased)),
        )
        is_letter = [
            codepoints[offset : offset + len(rows)] != 0
            for offset in range(MAX_NGRAM_LENGTH)
        ]
        hashes, keys = np.ones(len(rows), np.uint32), []
        for last in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) * _HASH_FACTOR
                + codepoints[last : last + len(rows)]
            ) * _HASH_FACTOR
            is_within_word = (
                np.logical_and.reduce(is_letter[1:last])
                if last > 1
                else is_letter[0] | is_letter[last]
            )
            keys.append((rows | hashes >> (32 - FEATURE_BITS))[is_within_word])
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts].astype(np.int64)
        return _Vectors(
            np.bincount(keys >> FEATURE_BITS, minlength=len(texts)),
            keys & (N_FEATURES - 1),
            counts,
        )


class _Vectors(NamedTuple):
    """Sparse rows in a CSR-like layout: the entry count of each row, and the feature index and value of each entry."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        sums[self.sizes > 0] = np.add.reduceat(
            entries, (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        )
        return sums

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to unit TF-IDF vectors. Sublinear TF scaling keeps repeated lines from dominating a text."""
        weights = (1 + np.log(self.values)) * idf[self.features]
        return self._replace(
            values=weights / np.repeat(np.sqrt(self._row_sums(weights**2)), self.sizes)
        )

    def products(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot products, with one row per vector and one column per centroid."""
        return np.stack(
            [
                self._row_sums(centroid[self.features] * self.values)
                for centroid in centroids
            ],
            axis=1,
        )

    def cluster_sums(self, labels: np.ndarray) -> np.ndarray:
        flat_indices = np.repeat(labels, self.sizes) * N_FEATURES + self.features
        return np.bincount(
            flat_indices, self.values, (labels.max() + 1) * N_FEATURES
        ).reshape(-1, N_FEATURES)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster_vectors(vectors: _Vectors, n_clusters: int) -> tuple[np.ndarray, float]:
    """Run spherical k-means on one language's vectors and return its centroids and breadth.

    Breadth is the number of distinct n-grams at which a text's squared cosine similarity is 1/2. It is estimated
    leave-one-out, excluding each text from its own centroid, to reflect how unseen text would score.
    """
    labels = np.arange(len(vectors.sizes)) % n_clusters
    for _ in range(_CLUSTERING_STEPS):
        nearest = vectors.products(_l2_normalize(vectors.cluster_sums(labels))).argmax(
            axis=1
        )
        labels = np.unique(nearest, return_inverse=True)[1]
    sums = vectors.cluster_sums(labels)
    dot_products = np.take_along_axis(vectors.products(sums), labels[:, None], axis=1)[
        :, 0
    ]
    squared_cosines = (dot_products - 1) ** 2 / np.maximum(
        (sums**2).sum(axis=1)[labels] - 2 * dot_products + 1, 1e-9
    )
    return _l2_normalize(sums), float(
        np.median(vectors.sizes * (1 / np.clip(squared_cosines, 1e-9, 1) - 1))
    )


@dataclass(frozen=True)
class LanguageCentroids:
    """The fitted classifier. ``languages`` and ``breadths`` have one entry for each row of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    breadths: np.ndarray

    def predict(self, counts: _Vectors, tolerance: float) -> pa.Array:
        has_letters = counts.sizes > 0
        if not self.languages:
            unknown = [UNDETERMINED] * len(has_letters)
            return struct_array(
                lang_pred=unknown, score=np.zeros(len(unknown)), rejected=~has_letters
            )
        cosines = counts.weighted(self.idf).products(self.centroids)
        nearest = cosines.argmax(axis=1)
        scores = np.minimum(cosines.max(axis=1), 1)
        expected_scores = np.sqrt(
            counts.sizes / np.maximum(counts.sizes + self.breadths[nearest], 1)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letters, nearest, len(self.languages))
        )
        return struct_array(
            lang_pred=labels,
            score=scores,
            rejected=scores <= tolerance * expected_scores,
        )


def _sample_per_language(docs: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language. Only hashes are ranked, by salted key first."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = labelled.select("lang", xxhash64("text").alias("draw"), "text")
    sample_keys = hashed.select("lang", "draw").distinct()
    for partition_key in (["lang", pmod("draw", lit(_SAMPLE_SALTS))], ["lang"]):
        sample_keys = top_n_per_key(
            sample_keys, partition_key, ["draw"], texts_per_language, "place"
        ).drop("place")
    return hashed.join(
        hint_hash_join(stage(sample_keys)), ["lang", "draw"], "semi"
    ).distinct()


def _make_ngram_extractor() -> Callable[[pa.Array], pa.Array]:
    counter = _GramCounter.build()

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        vectors = counter.count(texts)
        offsets = np.append(0, np.cumsum(vectors.sizes)).astype(np.int32)
        features, counts = (
            pa.ListArray.from_arrays(offsets, entries) for entries in vectors[1:]
        )
        return struct_array(features=features, counts=counts)

    return extract_ngrams


def fit_centroids(
    docs: DataFrame,
    texts_per_language: int = 1000,
    centroids_per_language: int = 4,
    texts_per_centroid: int = 10,
) -> LanguageCentroids:
    """Fit the classifier on ``text`` and ``lang``, sampling up to ``texts_per_language`` full texts per language.

    Sampling is by text hash, so it is deterministic and duplicates count once. Rows with a null language or no
    letters are ignored. Each language gets one centroid per ``texts_per_centroid`` texts, at least one and at most
    ``centroids_per_language``. Every task holds a copy of the classifier, so it is limited to ``MAX_CENTROIDS``.
    """
    with workspace(docs.sparkSession):
        ngrams = make_batched_udf(
            _make_ngram_extractor, "features array<bigint>, counts array<bigint>"
        )("text")
        texts = _sample_per_language(docs, texts_per_language).repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "draw"
        )
        sample = stage(
            texts.select(
                "lang",
                "draw",
                ngrams.features.alias("features"),
                ngrams.counts.alias("counts"),
            )
        )
        n_texts, n_languages = sample.agg(F.count("*"), count_distinct("lang")).first()
        if n_languages * centroids_per_language > MAX_CENTROIDS:
            raise SizeLimitExceededError(
                f"{n_languages} languages would need more than {MAX_CENTROIDS} centroids"
            )
        feature_counts = (
            sample.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_freqs = np.bincount(
            feature_counts["feature"].to_numpy(),
            feature_counts["count"].to_numpy(),
            N_FEATURES,
        )
        idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs))

        def fit_language(group: pa.Table) -> pa.Table:
            group = group.sort_by("draw")
            entries = (
                pc.list_flatten(group[column]).to_numpy()
                for column in ("features", "counts")
            )
            vectors = _Vectors(
                pc.list_value_length(group["features"]).to_numpy(), *entries
            ).weighted(idf)
            n_clusters = min(
                max(len(group) // texts_per_centroid, 1), centroids_per_language
            )
            centroids, breadth = _cluster_vectors(vectors, n_clusters)
            return pa.table(
                {
                    "lang": group["lang"][: len(centroids)],
                    "breadth": [breadth] * len(centroids),
                    "centroid": pack_binary(
                        centroids.astype(np.float32),
                        np.arange(len(centroids)) * N_FEATURES,
                    ),
                }
            )

        clustered = sample.groupBy("lang").applyInArrow(
            fit_language, "lang string, breadth double, centroid binary"
        )
        fitted = clustered.toArrow().sort_by(
            [("lang", "ascending"), ("centroid", "ascending")]
        )
    centroids = unpack_binary(fitted["centroid"], np.float32).reshape(-1, N_FEATURES)
    return LanguageCentroids(
        idf, centroids, tuple(fitted["lang"].to_pylist()), fitted["breadth"].to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageCentroids, tolerance: float = 0.4
) -> DataFrame:
    """Classify ``text``, adding ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    Short texts are far from every centroid, so the rejection threshold depends on length: the score must exceed
    ``tolerance`` times the expected score for a text in that language with the same number of distinct n-grams.
    Rejected texts are still labelled with the nearest language. Ties go to the first language in code point order.

    Text that is null or has no letters is labelled ``und``, scored 0 and rejected. A model with no languages predicts
    ``und`` for every row and rejects only text that is null or has no letters. Each row is classified independently,
    without truncation. Empty input returns no rows.
    """

    def make_predictor() -> Callable[[pa.Array], pa.Array]:
        counter = _GramCounter.build()
        return lambda texts: model.predict(counter.count(texts), tolerance)

    prediction = make_batched_udf(make_predictor, _PREDICTION_SCHEMA)("text")
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageCentroids, tolerance: float = 0.4
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the input columns unchanged."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model, tolerance
    )
    return predictions.filter(~col("rejected")).select("row.*")
