"""Substring deduplication: remove passages that occur earlier in the corpus, using suffix automata.

Matching every document against automata for the whole corpus would be quadratic. Instead, documents are split into
overlapping *segments*, and n-gram fingerprints identify the earlier segments that each one may duplicate. These
*references* are partitioned into shards, with one automaton per shard. Each segment probes only the shards that
contain its references, and only spans confirmed by an automaton are removed.

Shards with the most frequently probed references, such as boilerplate, have a fixed size and are broadcast. The number
of other shards grows with the corpus, so they are shuffled with their probe segments and never collected on one node.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelcast.arrays import ragged_indices
from reelcast.functions.columns import floor_div, total
from reelcast.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    make_batched_udf,
    pack_binary,
    find_run_starts,
    slice_by_bytes,
    struct_array,
    unpack_binary,
)
from reelcast.llm.suffix_automaton import SuffixAutomaton, global_word_position
from reelcast.llm.words import Words, hash_ngrams, assign_shards, word_bounds
from reelcast.operators.joins import lookup_join
from reelcast.sources.scratch import stage, workspace

_OCCURRENCE_TYPES = {
    "fingerprints": np.uint64,
    "doc_ids": np.int64,
    "segments": np.int32,
}
_LINK_TYPES = {
    "doc_id": np.int64,
    "segment": np.int32,
    "earlier_id": np.int64,
    "earlier_segment": np.int32,
}
_LINK_DTYPE = np.dtype(list(_LINK_TYPES.items()))
_OCCURRENCE_SCHEMA = (
    "bucket int, fingerprints binary, doc_ids binary, segments binary, links binary"
)
_LINK_SCHEMA = "doc_id bigint, segment int, earlier_id bigint, earlier_segment int"
_SEGMENT_SCHEMA = "doc_id bigint, text_hash bigint, segment int, shard int, salt int, is_reference boolean, words binary"
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
_ADJACENT_SEGMENTS_PER_SHARD = 16


@dataclass(frozen=True)
class ShardingParams:
    """Partitioning settings. These bound per-task memory and do not affect the result."""

    windows_per_segment: int = 128
    references_per_shard: int = 512
    readers_per_task: int = 8192
    broadcast_shards: int = 2
    slice_bytes: int = 1 << 22
    text_bytes_per_bucket: int = 1 << 23


def _link_to_earliest(
    fingerprints: np.ndarray, doc_ids: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of duplicate fingerprints and a link from each duplicate to its first occurrence."""
    order = fingerprints.argsort()
    group_sizes = np.diff(find_run_starts(fingerprints[order]), append=len(order))
    repeated = order[np.repeat(group_sizes > 1, group_sizes)]
    repeated = repeated[
        np.lexsort((segments[repeated], doc_ids[repeated], fingerprints[repeated]))
    ]
    _, rank = ragged_indices(group_sizes[group_sizes > 1])
    dup_idx = repeated[rank > 0]
    first_idx = repeated[(np.arange(len(rank)) - rank)[rank > 0]]
    return dup_idx, np.rec.fromarrays(
        [doc_ids[dup_idx], segments[dup_idx], doc_ids[first_idx], segments[first_idx]],
        _LINK_DTYPE,
    )


def _map_slices(
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    n_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        compute(batch[row_slice])
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], n_bytes)
    )


def _bucket_fingerprints(
    min_words: int, stride: int, n_buckets: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Bucket a slice's fingerprints. Duplicates within the slice are linked map-side and shuffled only once."""
    words = Words.of(docs["text"])
    row_idx, starts = ragged_indices(np.maximum(words.counts - min_words + 1, 0))
    fingerprints = hash_ngrams(words.hashes, min_words)[words.firsts[row_idx] + starts]
    columns = (
        fingerprints,
        docs["doc_id"].to_numpy()[row_idx],
        (starts // stride).astype(np.int32),
    )
    dup_idx, links = _link_to_earliest(*columns)
    links = links[dup_idx.argsort()]
    links = links[find_run_starts(links)]

    unique_idx = np.delete(np.arange(len(row_idx)), dup_idx)
    by_bucket = np.sort(
        assign_shards(fingerprints[unique_idx], n_buckets).astype(np.int64) << 32
        | unique_idx
    )
    buckets, unique_idx = (by_bucket >> 32).astype(np.int32), by_bucket & 0xFFFFFFFF
    bucket_starts = find_run_starts(buckets)
    packed = {
        name: pack_binary(column[unique_idx], bucket_starts)
        for name, column in zip(_OCCURRENCE_TYPES, columns)
    }
    link_offsets = np.linspace(
        0, len(links), len(bucket_starts), endpoint=False, dtype=np.int64
    )
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts],
            **packed,
            "links": pack_binary(links, link_offsets),
        }
    )


def _find_bucket_links(bucket: pa.Table) -> pa.Table:
    _, links = _link_to_earliest(
        *(
            unpack_binary(bucket[name], dtype)
            for name, dtype in _OCCURRENCE_TYPES.items()
        )
    )
    links = np.concatenate([links, unpack_binary(bucket["links"], _LINK_DTYPE)])
    return pa.table({name: np.ascontiguousarray(links[name]) for name in _LINK_TYPES})


def _find_links(
    texts: DataFrame, min_words: int, sharding: ShardingParams
) -> DataFrame:
    """Link the segment of each duplicate n-gram fingerprint to a segment containing an earlier occurrence."""
    (n_bytes,) = texts.agg(total(octet_length("text"))).first()
    n_buckets = n_bytes // sharding.text_bytes_per_bucket + 1
    fingerprint_slice = partial(
        _bucket_fingerprints, min_words, sharding.windows_per_segment, n_buckets
    )
    occurrences = texts.mapInArrow(
        partial(_map_slices, fingerprint_slice, sharding.slice_bytes),
        _OCCURRENCE_SCHEMA,
    )
    return (
        occurrences.groupBy("bucket")
        .applyInArrow(_find_bucket_links, _LINK_SCHEMA)
        .distinct()
    )


def _assign_reference_shards(links: DataFrame, sharding: ShardingParams) -> DataFrame:
    """Assign hot references to the broadcast shards and hash-partition the rest, co-locating adjacent segments."""
    join_keys = ["earlier_id", "earlier_segment"]
    references = stage(links.groupBy(join_keys).count())
    n_shards = max(
        math.ceil(references.count() / sharding.references_per_shard)
        - sharding.broadcast_shards,
        1,
    )
    n_broadcast = sharding.broadcast_shards * sharding.references_per_shard
    hot_refs = references.orderBy(desc("count"), *join_keys).limit(n_broadcast)
    row_idx = row_number().over(Window.partitionBy(lit(0)).orderBy(join_keys)) - 1
    hot_shards = stage(
        hot_refs.select(
            *join_keys, floor_div(row_idx, sharding.references_per_shard).alias("shard")
        )
    )
    range_hash = xxhash64(
        "earlier_id", floor_div(col("earlier_segment"), _ADJACENT_SEGMENTS_PER_SHARD)
    )
    shard = coalesce(
        "shard", sharding.broadcast_shards + pmod(range_hash, lit(n_shards))
    )
    return references.join(broadcast(hot_shards), join_keys, "left").select(
        *join_keys, shard.cast("int").alias("shard"), "count"
    )


def _build_segment_routes(links: DataFrame, sharding: ShardingParams) -> DataFrame:
    """Route segments to shards. Shards with many probes are salted, and their references are replicated per salt."""
    join_keys = ["earlier_id", "earlier_segment"]
    n_tasks = ceil(
        F.sum("count").over(Window.partitionBy("shard")) / sharding.readers_per_task
    )
    n_salts = when(col("shard") < sharding.broadcast_shards, 1).otherwise(n_tasks)
    references = stage(
        _assign_reference_shards(links, sharding).select(
            *join_keys, "shard", n_salts.cast("int").alias("n_salts")
        )
    )
    probe_salt = pmod(F.hash("doc_id", "segment"), col("n_salts")).alias("salt")
    all_salts = explode(sequence(lit(0), col("n_salts") - 1))
    probe_routes = lookup_join(links, references, join_keys).select(
        "doc_id", "segment", "shard", probe_salt
    )
    reference_routes = references.select(*join_keys, "shard", all_salts, lit(True))
    return probe_routes.withColumn("is_reference", lit(False)).union(reference_routes)


def _extract_segments(
    min_words: int, stride: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Explode each document's ``routes`` into one row per route, with the segment's word hashes."""
    words = Words.of(docs["text"])
    routes = docs["routes"].flatten()
    row_idx, _ = ragged_indices(pc.list_value_length(docs["routes"]).to_numpy())
    starts = routes.field("segment").to_numpy().astype(np.int64) * stride
    sizes = np.clip(words.counts[row_idx] - starts, 0, stride + min_words - 1)
    route_idx, offset = ragged_indices(sizes)
    hashes = words.hashes[(words.firsts[row_idx] + starts)[route_idx] + offset]
    doc_keys = {name: docs[name].take(row_idx) for name in ("doc_id", "text_hash")}
    route_fields = dict(zip(routes.type.names, routes.flatten()))
    return pa.record_batch(
        {
            **doc_keys,
            **route_fields,
            "words": pack_binary(hashes, np.cumsum(sizes) - sizes),
        }
    )


def _iter_passages(
    segments: pa.Table | pa.RecordBatch, stride: int
) -> Iterator[tuple[int, list[int]]]:
    segment_keys = zip(segments["doc_id"].to_pylist(), segments["segment"].to_pylist())
    for (doc_id, segment), words in zip(segment_keys, as_bytes(segments["words"])):
        yield global_word_position(doc_id, segment * stride), np.frombuffer(
            words, np.uint64
        ).tolist()


def _build_automaton(references: pa.Table, stride: int) -> SuffixAutomaton:
    sorted_refs = references.sort_by(
        [(name, "ascending") for name in ("doc_id", "segment", "text_hash")]
    )
    return SuffixAutomaton.build(_iter_passages(sorted_refs, stride))


def _probe_shard(
    probes: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
    stride: int,
) -> pa.Table:
    matches = []
    probe_keys = zip(
        *(
            probes[name].to_pylist()
            for name in ("doc_id", "text_hash", "segment", "shard")
        )
    )
    for (doc_id, text_hash, segment, shard), passage in zip(
        probe_keys, _iter_passages(probes, stride)
    ):
        for start, end in get_automaton(shard).repeated_spans(*passage, min_words):
            matches.append(
                (doc_id, text_hash, segment * stride + start, segment * stride + end)
            )
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 4).T),
        names=["doc_id", "text_hash", "start", "end"],
    )


def _match_segments(
    segments: DataFrame, min_words: int, sharding: ShardingParams
) -> DataFrame:
    """Match each probe segment against its shard and return the repeated spans as word offsets in the document."""
    stride = sharding.windows_per_segment
    is_reference = col("is_reference")
    is_broadcast = col("shard") < sharding.broadcast_shards

    def build_serialized_automaton(references: pa.Table) -> pa.Table:
        automaton = pickle.dumps(tuple(_build_automaton(references, stride)))
        return pa.table({"shard": references["shard"][:1], "automaton": [automaton]})

    hot_shards = segments.filter(is_broadcast & is_reference).groupBy("shard")
    serialized_automata = hot_shards.applyInArrow(
        build_serialized_automaton, "shard int, automaton binary"
    )
    broadcast_automata = segments.sparkSession.sparkContext.broadcast(
        dict(serialized_automata.collect())
    )

    def match_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_automaton = cache(
            lambda shard: SuffixAutomaton(
                *pickle.loads(broadcast_automata.value[shard])
            )
        )
        for probes in batches:
            yield from _probe_shard(
                probes, get_automaton, min_words, stride
            ).to_batches()

    def match_shuffled_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard.filter(shard["is_reference"]), stride)
        return _probe_shard(
            shard.filter(pc.invert(shard["is_reference"])),
            lambda _: automaton,
            min_words,
            stride,
        )

    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = (
        segments.filter(~is_broadcast)
        .repartition(n_partitions, "shard", "salt")
        .groupBy("shard", "salt")
    )
    broadcast_matches = segments.filter(is_broadcast & ~is_reference).mapInArrow(
        match_broadcast_shards, _SPAN_SCHEMA
    )
    try:
        return stage(
            broadcast_matches.union(
                shuffled.applyInArrow(match_shuffled_shard, _SPAN_SCHEMA)
            )
        )
    finally:
        broadcast_automata.destroy()


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts.

    Per-document arrays compress so well that their file size is an unsafe basis for choosing a broadcast join.
    """
    return df.hint("shuffle_hash")


def _find_spans(docs: DataFrame, min_words: int, sharding: ShardingParams) -> DataFrame:
    """Return the repeated ``spans`` for each ``doc_id`` and ``text_hash`` that has any. Spans may overlap."""
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    with workspace(docs.sparkSession) as stage_result:
        links = stage(_find_links(texts, min_words, sharding))
        route = struct("segment", "shard", "salt", "is_reference")
        routes = stage(
            _build_segment_routes(links, sharding)
            .groupBy("doc_id")
            .agg(collect_set(route).alias("routes"))
        )
        routed_docs = texts.join(_hint_shuffle_hash(routes), "doc_id").withColumn(
            "text_hash", xxhash64("text")
        )
        extract = partial(_extract_segments, min_words, sharding.windows_per_segment)
        segments = stage(
            routed_docs.mapInArrow(
                partial(_map_slices, extract, SLICE_BYTES), _SEGMENT_SCHEMA
            )
        )
        spans = _match_segments(segments, min_words, sharding).groupBy(
            "doc_id", "text_hash"
        )
        return stage_result(
            spans.agg(sort_array(collect_set(array("start", "end"))).alias("spans"))
        )


def _remove_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove the sorted word ``spans`` and return the cleaned text, the original word count and the merged spans."""
    starts, ends = word_bounds(text)
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    # Remove each span's trailing whitespace too, or its leading whitespace if the span ends the text.
    fragments, cursor = [], 0
    for start, end in merged:
        if end < len(starts):
            fragments.append(text[cursor : starts[start]])
            cursor = starts[end]
        else:
            fragments.append(text[cursor : ends[start - 1] if start else 0])
            cursor = len(text)
    return b"".join([*fragments, text[cursor:]]), len(starts), merged


def _clean_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = (
        _remove_spans(text, doc_spans or [])
        for text, doc_spans in zip(as_bytes(texts), spans.to_pylist())
    )
    cleaned, n_words, removed_spans = zip(*results)
    return struct_array(
        text=pa.array(
            cleaned, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        ).view(pa.string()),
        n_words=n_words,
        n_removed=[
            sum(end - start for start, end in merged) for merged in removed_spans
        ],
        removed_spans=pa.array(removed_spans, _SPAN_LIST_TYPE),
    )


def _prepare_span_removal(
    docs: DataFrame, min_words: int, sharding: ShardingParams
) -> tuple[DataFrame, Column]:
    """Return the input rows, nested in a ``row`` struct and joined to their spans, and the text-cleaning expression."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spans = _hint_shuffle_hash(_find_spans(docs, min_words, sharding))
    text_hash = xxhash64("text").alias("text_hash")
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), text_hash, struct("*").alias("row")
    )
    cleaned = make_batched_udf(lambda: _clean_texts, _CLEANED_SCHEMA)(
        "row.text", "spans"
    )
    return keyed_docs.join(spans, ["doc_id", "text_hash"], "left"), cleaned


def find_repeated_spans(
    docs: DataFrame, min_words: int = 20, sharding: ShardingParams = ShardingParams()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` and the deduplicated ``text`` for each row.

    A word is removed if it belongs to an n-gram of ``min_words`` words that also starts earlier, either in a document
    with a lower id or in the same document. Matching uses the original input, even if the earlier occurrence is itself
    removed. Spans are zero-based, end-exclusive word offsets. The remaining text keeps its formatting, and a text
    without duplicates is unchanged. Fingerprint matches are always verified before removal; a duplicate is missed
    only if its 64-bit fingerprints collide with others.

    A null text stays null and has zero words. Long texts are not truncated. Rows with a null id cannot be ordered and
    are excluded from matching. Duplicate rows are treated as one document and get the same result. Empty input
    returns no rows, and other columns are ignored.
    """
    joined, cleaned = _prepare_span_removal(
        docs.select("doc_id", "text"), min_words, sharding
    )
    field_names = "n_words", "n_removed", "removed_spans", "text"
    return joined.select("doc_id", *(cleaned[name].alias(name) for name in field_names))


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, sharding: ShardingParams = ShardingParams()
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_spans``, preserving all rows and all other columns."""
    joined, cleaned = _prepare_span_removal(docs, min_words, sharding)
    return joined.select(
        col("row").withField("text", cleaned["text"]).alias("row")
    ).select("row.*")
