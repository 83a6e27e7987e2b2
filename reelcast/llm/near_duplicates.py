"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates cost only an aggregation.
2. Generate candidate pairs with the LSH forest. Subtrees that are too large to pair exhaustively, e.g. because of
   shared boilerplate, fall back to prefix filtering on the rarest shingles, which misses no matches. Each connected
   component of candidates is a candidate cluster, identified by the ``family`` column.
3. Verify matches on the full shingle sets, between any two members of a cluster rather than only tree neighbours:
   a thousand edits of one text may each match the original but not each other. Tasks compare blocks of bounded size
   and emit one edge per document instead of one per pair. Large clusters of near duplicates are resolved through
   their most central member. Large clusters of near misses, such as filled-in forms, are pruned using the number
   of shingles unique to each member.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from reelcast.functions.columns import floor_div
from reelcast.llm.components import connected_components, find_local_components
from reelcast.llm.documents import hint_hash_join
from reelcast.llm.lsh_forest import LSHForestParams, find_candidate_pairs
from reelcast.llm.minhash import intersection_sizes, build_shingle_sets, sketch
from reelcast.operators.joins import lookup_join
from reelcast.sources.scratch import stage, workspace

_LIGHTEST_TEXT_BYTES = 1 << 12


@dataclass(frozen=True)
class NearDedupParams:
    """Parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity``. Candidate clusters are compared in blocks of about ``block_bytes`` of text, which affects the
    execution plan but not the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    forest: LSHForestParams = LSHForestParams()
    block_bytes: int = 1 << 22

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.limit <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and similarity above 0 and at most 1"
            )

    @property
    def limit(self) -> Fraction:
        """The similarity threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.similarity).limit_denominator(10**6)


def _compare(tiles: DataFrame, nearness: NearDedupParams) -> DataFrame:
    """Within each ``family`` and ``tile``, compare the rows flagged ``is_probe`` with all rows.

    Return, per document, the lowest id in its local component as ``root`` and its mean similarity as ``centrality``.
    """
    threshold = nearness.limit

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(tile["text"], nearness.shingle_words)
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        overlaps = intersection_sizes(shingles, sizes, probes)
        union_sizes = np.maximum(sizes[probes, None] + sizes - overlaps, 1)
        ids, first_idx, nodes = np.unique(
            tile["doc_id"].to_numpy(), return_index=True, return_inverse=True
        )
        probe_idx, match_idx = np.nonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        roots = find_local_components(
            len(ids), nodes[probes[probe_idx]], nodes[match_idx]
        )
        edges = (
            tile.select(["family", "tile", "doc_id"])
            .take(first_idx)
            .append_column("root", [ids[roots]])
        )
        return edges.append_column(
            "centrality", [(overlaps / union_sizes).mean(axis=0)[first_idx]]
        )

    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.select(
        "family", "tile", "doc_id", "text", "is_probe"
    ).repartition(n_partitions, "family", "tile")
    schema = "family bigint, tile bigint, doc_id bigint, root bigint, centrality double"
    return stage(
        partitioned.groupBy("family", "tile").applyInArrow(compare_tile, schema)
    )


def _count_blocks(
    members: DataFrame, nearness: NearDedupParams, name: str
) -> DataFrame:
    effective_bytes = greatest(octet_length("text"), lit(_LIGHTEST_TEXT_BYTES))
    n_blocks = least(ceil(F.sum(effective_bytes) / nearness.block_bytes), count("*"))
    return members.groupBy("family").agg(n_blocks.alias(name))


def _assign_block(n_blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks))


def _explode_block_ids(n_blocks: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(n_blocks) - 1))


def _compare_blocks(
    probes: DataFrame, candidates: DataFrame, nearness: NearDedupParams
) -> DataFrame:
    """Compare every block of ``probes`` with every block of ``candidates`` in the same cluster."""
    n_grid_rows = _count_blocks(probes, nearness, "n_down")
    n_grid_cols = _count_blocks(candidates, nearness, "n_across")
    grids = stage(n_grid_rows.join(n_grid_cols, "family"))

    def assign_tiles(
        df: DataFrame,
        row_block: Callable[[str], Column],
        col_block: Callable[[str], Column],
    ) -> DataFrame:
        with_grid = lookup_join(df, grids, ["family"]).withColumn(
            "down", row_block("n_down")
        )
        tile = col("down") * col("n_across") + col("across")
        return with_grid.withColumn("across", col_block("n_across")).select(
            "family", tile.alias("tile"), "doc_id", "text"
        )

    probe_tiles = assign_tiles(probes, _assign_block, _explode_block_ids).withColumn(
        "is_probe", lit(True)
    )
    candidate_tiles = assign_tiles(
        candidates, _explode_block_ids, _assign_block
    ).withColumn("is_probe", lit(False))
    return _compare(probe_tiles.union(candidate_tiles), nearness)


def _with_size_bounds(members: DataFrame, nearness: NearDedupParams) -> DataFrame:
    """Add each member's shingle count (``size``) and an upper bound on the size of any matching set (``reach``).

    A match at similarity t requires an overlap of t / (1 + t) of the combined sizes, and shingles unique to one member
    of the cluster cannot contribute. Counts are pre-aggregated, so each block shuffles each distinct shingle once.
    """
    join_keys = ["doc_id", "text_hash"]
    threshold = nearness.limit

    def count_doc_freqs(block: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(block["text"], nearness.shingle_words)
        distinct, first_idx, doc_freqs = np.unique(
            shingles.view(np.int64), return_index=True, return_counts=True
        )
        first_docs = block.select(["family", *join_keys]).take(
            np.repeat(np.arange(len(sizes)), sizes)[first_idx]
        )
        return first_docs.append_column("shingle", [distinct]).append_column(
            "n_holders", [doc_freqs]
        )

    members = members.withColumn("text_hash", xxhash64("text"))
    schema = "family bigint, doc_id bigint, text_hash bigint, shingle bigint, n_holders bigint"
    by_shingle = (
        members.groupBy("family", "tile")
        .applyInArrow(count_doc_freqs, schema)
        .groupBy("family", "shingle")
    )
    shingles = by_shingle.agg(
        F.sum("n_holders").alias("n_holders"),
        *(F.min(name).alias(name) for name in join_keys)
    )
    unique_counts = stage(
        shingles.filter(col("n_holders") == 1)
        .groupBy(join_keys)
        .agg(count("*").alias("n_alone"))
    )
    with_sizes = members.withColumn(
        "size", sketch("text", nearness.shingle_words, n_hashes=1)["n_shingles"]
    )
    max_overlap = col("size") - zeroifnull("n_alone")
    max_match_size = floor_div(
        max_overlap * (threshold.numerator + threshold.denominator), threshold.numerator
    ) - col("size")
    return stage(
        with_sizes.join(hint_hash_join(unique_counts), join_keys, "left").withColumn(
            "reach", max_match_size
        )
    )


def _filter_by_size_bounds(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the ``members`` whose size bounds may allow a match with one of the ``candidates`` in their cluster."""
    bounds = stage(
        candidates.groupBy("family").agg(
            F.min("size").alias("smallest"), F.max("reach").alias("farthest")
        )
    )
    within_bounds = (col("smallest") <= col("reach")) & (col("size") <= col("farthest"))
    return (
        lookup_join(members, bounds, ["family"])
        .filter(within_bounds)
        .select(members.columns)
    )


def _find_unmatched_member_edges(
    members: DataFrame, nearness: NearDedupParams
) -> DataFrame:
    """Find edges for the members flagged ``is_stray``, pruning by size bounds first if they span several blocks.

    The smaller set of a matching pair always has ``size <= reach``. Members that fail this check, as near misses
    usually do, cannot match each other, so they are compared only with members that pass it.
    """
    is_unmatched = col("is_stray")
    can_match_own_size = col("size") <= col("reach")
    if (
        _count_blocks(members.filter(is_unmatched), nearness, "n_blocks")
        .filter(col("n_blocks") > 1)
        .isEmpty()
    ):
        return _compare_blocks(members.filter(is_unmatched), members, nearness)
    members = _with_size_bounds(members, nearness)

    def prune_and_compare(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        probes = _filter_by_size_bounds(probes, candidates)
        return _compare_blocks(
            probes, _filter_by_size_bounds(candidates, probes), nearness
        )

    regular_edges = prune_and_compare(
        members.filter(is_unmatched & can_match_own_size), members
    )
    near_miss_edges = prune_and_compare(
        members.filter(is_unmatched & ~can_match_own_size),
        members.filter(~is_unmatched & can_match_own_size),
    )
    return regular_edges.union(near_miss_edges)


def _find_cross_block_edges(
    members: DataFrame, block_edges: DataFrame, nearness: NearDedupParams
) -> DataFrame:
    """Find the remaining edges of clusters that span several blocks.

    Each cluster's most central member (its hub) is replicated to all of its blocks. Members connected to the hub
    need no pairwise comparison, so a large group of duplicates is resolved in linear time. The remaining members
    are flagged ``is_stray`` and compared separately.
    """
    hub_ids = block_edges.groupBy("family").agg(
        max_by("doc_id", "centrality").alias("doc_id")
    )
    hubs = members.join(hint_hash_join(hub_ids), ["family", "doc_id"]).withColumn(
        "tile", _explode_block_ids("n_blocks")
    )
    edges = _compare(members.unionByName(hubs), nearness)
    hub_roots = edges.join(hub_ids, ["family", "doc_id"]).select(
        "family", "tile", "root"
    )
    unmatched = edges.join(hub_roots, ["family", "tile", "root"], "anti")
    unmatched_ids = stage(unmatched.select("doc_id", lit(True).alias("is_stray")))
    if unmatched_ids.isEmpty():
        return edges
    flagged_members = stage(
        members.join(hint_hash_join(unmatched_ids), "doc_id", "left").fillna(
            {"is_stray": False}
        )
    )
    return edges.union(_find_unmatched_member_edges(flagged_members, nearness))


def _verify_candidates(
    texts: DataFrame, clusters: DataFrame, nearness: NearDedupParams
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) that connect exactly the members that match directly or transitively."""
    members = stage(
        texts.join(hint_hash_join(clusters), "doc_id").distinct()
    ).withColumn("is_probe", lit(True))
    large_clusters = stage(
        _count_blocks(members, nearness, "n_blocks").filter(col("n_blocks") > 1)
    )
    members = lookup_join(members, large_clusters, ["family"], "left").withColumn(
        "tile", zeroifnull(_assign_block("n_blocks"))
    )
    edges = _compare(members, nearness)
    if not large_clusters.isEmpty():
        edges = edges.union(
            _find_cross_block_edges(
                members.filter(col("n_blocks") > 1), edges, nearness
            )
        )
    return edges.select("doc_id", "root")


def _get_prefix_shingles(docs: DataFrame, nearness: NearDedupParams) -> DataFrame:
    """Return each text's prefix shingles: those that could be the rarest it shares with a matching text in ``docs``.

    Shingles are ordered globally by document frequency, then by hash. A match at similarity t requires the suffix
    from the first shared shingle to cover at least t of the text's ``size``. The suffix length also gives an upper
    bound on the other text's size (``reach``).
    """
    threshold = nearness.limit

    def count_doc_freqs(block: pa.Table) -> pa.Table:
        shingles, _ = build_shingle_sets(block["text"], nearness.shingle_words)
        distinct, doc_freqs = np.unique(shingles.view(np.int64), return_counts=True)
        block_ids = pa.repeat(block["block"][0], len(distinct))
        return pa.table(
            {"block": block_ids, "shingle": distinct, "n_holders": doc_freqs}
        )

    def select_prefixes(block: pa.Table, shared: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(block["text"], nearness.shingle_words)
        shingles = shingles.view(np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        doc_freqs = (
            shared["n_holders"]
            .take(pc.index_in(shingles, shared["shingle"]))
            .fill_null(1)
            .to_numpy()
        )
        # Ties are broken by hash because the sort is stable and each text's shingles are already in hash order.
        order = np.lexsort((doc_freqs, rows))
        size = sizes[rows]
        suffix_len = np.cumsum(sizes)[rows] - np.arange(len(rows))
        max_match_size = (
            suffix_len
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - size
        )
        ids = block["doc_id"].to_numpy()[rows]
        postings = pa.table(
            {
                "doc_id": ids,
                "shingle": shingles[order],
                "size": size,
                "reach": max_match_size,
            }
        )
        return postings.filter(
            (doc_freqs[order] > 1)
            & (suffix_len * threshold.denominator >= size * threshold.numerator)
        )

    n_blocks = _count_blocks(
        docs.withColumn("family", lit(0)), nearness, "n_blocks"
    ).first()["n_blocks"]
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    )
    blocks = with_blocks.repartition(n_partitions, "block").groupBy("block")
    block_freqs = blocks.applyInArrow(
        count_doc_freqs, "block bigint, shingle bigint, n_holders bigint"
    )
    # Counts are pre-aggregated, so even the most frequent shingle's window partition has at most one row per block.
    global_freqs = block_freqs.withColumn(
        "n_holders", F.sum("n_holders").over(Window.partitionBy("shingle"))
    )
    shared = (
        global_freqs.filter(col("n_holders") > 1)
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    return stage(
        blocks.cogroup(shared).applyInArrow(
            select_prefixes, "doc_id bigint, shingle bigint, size bigint, reach bigint"
        )
    )


def _find_prefix_filter_candidates(
    texts: DataFrame, nearness: NearDedupParams, crowded: DataFrame
) -> DataFrame:
    """Return edges (``left``, ``right``) that put any two matching documents in ``crowded`` into the same cluster.

    At their rarest shared shingle, two matching documents are within each other's size bound, so the smaller one has
    ``size <= reach``. One such document per shingle is the anchor for all documents within the bounds, which gives
    one edge per document containing the shingle instead of one per pair.
    """
    with workspace(texts.sparkSession) as persist:
        postings = _get_prefix_shingles(
            stage(texts.join(hint_hash_join(crowded), "doc_id").distinct()), nearness
        )
        aggs = (
            F.min("doc_id").alias("left"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        anchors = stage(
            postings.filter(col("size") <= col("reach")).groupBy("shingle").agg(*aggs)
        )
        within_bounds = (col("smallest") <= col("reach")) & (
            col("size") <= col("farthest")
        )
        candidates = lookup_join(postings, anchors, ["shingle"]).filter(within_bounds)
        return persist(
            candidates.select("left", col("doc_id").alias("right")).distinct()
        )


def group_near_duplicates(
    docs: DataFrame, nearness: NearDedupParams = NearDedupParams()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its group) and ``kept`` flag.

    Shingles are built from the whole ``text`` with ASCII letters lowercased; a text shorter than a shingle yields one.
    The similarity threshold is inclusive, and every match is verified. Regardless of the other documents, a match is
    missed only if the two signatures happen to share no prefix in any tree or have far too few hashes in common.

    A text that is null or has no words has no shingles and no matches. A row with a null id has no matches and no
    component, and is kept. Rows with the same id are treated as one document with the union of their matches. Empty
    input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with workspace(docs.sparkSession) as persist:
        sketch_col = sketch("text", nearness.shingle_words, nearness.forest.n_hashes)
        sketches = stage(
            texts.select("doc_id", sketch_col.alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        aggs = (
            F.min("doc_id").alias("doc_id"),
            first("signature").alias("signature"),
            count("*").alias("copies"),
        )
        distinct_sets = stage(valid_sketches.groupBy("digest").agg(*aggs))
        duplicate_sets = stage(
            distinct_sets.filter(col("copies") > 1).select(
                "digest", col("doc_id").alias("root")
            )
        )
        exact_edges = lookup_join(
            valid_sketches.select("doc_id", "digest"), duplicate_sets, ["digest"]
        ).select("doc_id", "root")

        pair_crowded = partial(_find_prefix_filter_candidates, texts, nearness)
        clusters = connected_components(
            find_candidate_pairs(
                distinct_sets, nearness.similarity, nearness.forest, pair_crowded
            )
        )
        edges = _verify_candidates(texts, clusters.toDF("doc_id", "family"), nearness)
        components = connected_components(
            edges.union(exact_edges).toDF("left", "right")
        ).toDF("doc_id", "component")
        grouped = sketches.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        component_id = coalesce("component", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return persist(
            grouped.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupParams = NearDedupParams()
) -> DataFrame:
    """Keep the row with the lowest id in each ``group_near_duplicates`` group, leaving the input columns unchanged.

    Rows with the same id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, nearness).filter(col("doc_id").isNotNull())
    dropped_ids = stage(groups.filter(~col("kept")).select("doc_id"))
    retained_docs = docs.join(
        hint_hash_join(dropped_ids), docs["doc_id"] == dropped_ids["doc_id"], "anti"
    )
    if groups.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return retained_docs
    by_id = retained_docs.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    deduplicated = by_id.agg(min_by(struct("*"), struct("text")).alias("row")).select(
        "row.*"
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))
