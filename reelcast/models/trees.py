"""Array-based decision forests: vectorized tree traversal and Arrow serialization."""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelcast.arrays import take_unchecked
from reelcast.errors import MalformedInputError, SizeLimitExceededError
from reelcast.models.bootstrap import ROWS_PER_MASK, pack_bitmasks

# Slightly more than five forests of 200 complete trees of depth 15. Real trees are far from complete.
MAX_FOREST_NODES = 1 << 26

MAX_OUTCOMES_PER_BLOCK = 1 << 25
MIN_ROWS_PER_BLOCK = 2048
MAX_ROWS_PER_BLOCK = 60_000
TREES_AT_ONCE = 16

# The feature index of the year, and the sentinel index that marks a leaf.
YEAR = 0
LEAF = -1

NODE_TYPE = pa.struct(
    [
        ("feature", pa.int32()),
        ("threshold", pa.float64()),
        ("left_node", pa.int32()),
        ("right_node", pa.int32()),
        ("leaf_share", pa.float64()),
    ]
)


class Tree(NamedTuple):
    """A decision tree in breadth-first order. A row goes to the left child if its ``feature`` is at most ``cut``.

    Feature values are small integers: 0 or 1, or the year's bin index (the number of the forest's year cuts below it).
    """

    feature: np.ndarray
    cut: np.ndarray
    depth: int

    @property
    def left(self) -> np.ndarray:
        """The left child index of each split. The right child is at the next index; children are ordered by parent."""
        return 2 * np.cumsum(self.feature != LEAF) - 1

    @property
    def left_or_self(self) -> np.ndarray:
        """Same as ``left``, except that each leaf points to itself."""
        nodes = np.arange(len(self.feature))
        split_nodes = np.flatnonzero(self.feature != LEAF)
        nodes[split_nodes] = np.arange(1, 2 * len(split_nodes), 2)
        return nodes


class Forest(NamedTuple):
    """Trees, per-node engagement rates, and the ascending standardized-year thresholds that year cuts index into."""

    trees: list[Tree]
    shares: list[np.ndarray]
    year_cuts: np.ndarray

    @property
    def n_nodes(self) -> int:
        return sum(map(len, self.shares))


def fits_in_task(n_nodes: int) -> bool:
    return n_nodes <= MAX_FOREST_NODES


def validate_forest_size(n_nodes: int) -> None:
    """Raise ``SizeLimitExceededError`` if the trees are too large to broadcast."""
    if not fits_in_task(n_nodes):
        raise SizeLimitExceededError(
            f"the trees have over {MAX_FOREST_NODES} nodes, too many to send to every task"
        )


def rows_per_block(n_features: int, year_cuts: np.ndarray) -> int:
    """Return a block size that keeps ``SplitOutcomes`` small.

    The minimum size is safe because a small block uses few features, regardless of the total feature count.
    """
    return int(
        np.clip(
            MAX_OUTCOMES_PER_BLOCK // (n_features + len(year_cuts)),
            MIN_ROWS_PER_BLOCK,
            MAX_ROWS_PER_BLOCK,
        )
    )


class Pieces(NamedTuple):
    """Traversal state. Each piece is a non-empty bitmask of the rows in a 64-row bundle that are at the same node."""

    nodes: np.ndarray
    bundles: np.ndarray
    masks: np.ndarray

    def descend(
        self,
        goes_right: np.ndarray,
        node_offsets: np.ndarray,
        left: np.ndarray,
        n_levels: int,
    ) -> "Pieces":
        """Descend ``n_levels`` levels, splitting pieces whose rows diverge. New pieces are appended at the end.

        ``goes_right`` holds one bitmask per bundle for each node, starting at the node's entry in ``node_offsets``.
        A leaf sends no rows right and is its own ``left`` child.
        """
        n_pieces = len(self.nodes)
        goes_right = goes_right.view(np.int64)
        buffer = np.empty((len(self), 3 * n_pieces), np.int64)
        buffer[:, :n_pieces] = self.nodes, self.bundles, self.masks.view(np.int64)
        for _ in range(n_levels):
            nodes, bundles, masks = buffer[:, :n_pieces]
            mask_indices = take_unchecked(node_offsets, nodes)
            mask_indices += bundles
            right_masks = take_unchecked(goes_right, mask_indices)
            right_masks &= masks
            all_right = right_masks == masks
            np.add(take_unchecked(left, nodes), all_right, out=nodes)
            (diverging,) = ((right_masks != 0) ^ all_right).nonzero()
            new_masks = take_unchecked(right_masks, diverging)
            new_slots = slice(n_pieces, n_pieces + len(diverging))
            masks[diverging] ^= new_masks
            if (n_pieces := new_slots.stop) > buffer.shape[1]:
                buffer = np.tile(buffer, 2)
            buffer[:, new_slots] = (
                take_unchecked(nodes, diverging) + 1,
                take_unchecked(bundles, diverging),
                new_masks,
            )
        nodes, bundles, masks = buffer[:, :n_pieces]
        return Pieces(nodes, bundles, masks.view(np.uint64))


class SplitOutcomes:
    """The outcome of every possible split for each row in a block, bit-packed so the table fits in CPU cache.

    Only features and years present in the block are stored. ``local_numbers`` maps each present feature to a
    1-based local index, and all others to 0.
    """

    def __init__(
        self, year_ranks: np.ndarray, active_features: np.ndarray, n_features: int
    ):
        """Precompute the split outcomes for a block of rows.

        ``year_ranks`` counts the year cuts below each row's year; ``active_features`` is the rows' ``set_features``.
        """
        self.n_rows = len(year_ranks)
        flat_indices = np.flatnonzero(active_features > 0)
        features = take_unchecked(active_features, flat_indices)
        is_present = np.bincount(features, minlength=n_features) > 0
        self.local_numbers = np.cumsum(is_present) * is_present
        self.n_local_features = np.count_nonzero(is_present) + 1
        self._ranks, local_ranks = np.unique(year_ranks, return_inverse=True)
        n_padding = -self.n_rows % ROWS_PER_MASK
        has_feature = np.zeros((self.n_local_features, self.n_rows + n_padding), bool)
        has_feature[self.local_numbers[features], flat_indices % self.n_rows] = True
        local_ranks = np.pad(local_ranks.astype(np.int32), (0, n_padding))
        above_cut = (
            local_ranks >= np.arange(len(self._ranks) + 1, dtype=np.int32)[:, None]
        )
        self._goes_right = np.vstack(
            [
                pack_bitmasks(bits).reshape(len(bits), -1)
                for bits in (has_feature, above_cut)
            ]
        )

    def _lines(self, tree: Tree) -> np.ndarray:
        """Return each node's row index in the outcome table."""
        never_right = 0
        always_right = self.n_local_features
        outcome_indices = take_unchecked(
            self.local_numbers, np.maximum(tree.feature, YEAR)
        )
        constant_splits = np.flatnonzero((tree.cut != 0) & (tree.feature > YEAR))
        outcome_indices[constant_splits] = np.where(
            tree.cut[constant_splits] < 0, always_right, never_right
        )
        year_splits = np.flatnonzero(tree.feature == YEAR)
        outcome_indices[year_splits] = always_right + np.searchsorted(
            self._ranks, tree.cut[year_splits], "right"
        )
        return outcome_indices

    def leaves(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return the leaf that each row reaches in each tree, as an index into the trees' concatenated nodes.

        Rows are traversed in bundles of 64, so traversal is faster when adjacent rows are similar.
        """
        n_bundles = self._goes_right.shape[1]
        roots = np.cumsum([0, *(len(tree.feature) for tree in trees[:-1])])
        left = np.concatenate(
            [tree.left_or_self + root for tree, root in zip(trees, roots)]
        )
        # Bundle indices are global across trees, so subtract each tree's first bundle index from its offsets.
        node_offsets = np.concatenate(
            [(self._lines(tree) - i) * n_bundles for i, tree in enumerate(trees)]
        )
        n_initial = len(trees) * n_bundles
        initial = Pieces(
            roots.repeat(n_bundles),
            np.arange(n_initial),
            ~np.zeros(n_initial, np.uint64),
        )
        nodes, bundles, masks = initial.descend(
            self._goes_right, node_offsets, left, max(tree.depth for tree in trees)
        )

        leaves = nodes[:n_initial].repeat(ROWS_PER_MASK)
        set_bits = np.flatnonzero(
            np.unpackbits(masks[n_initial:].view(np.uint8), bitorder="little").view(
                bool
            )
        )
        piece_indices = set_bits // ROWS_PER_MASK
        row_offsets = (
            bundles[n_initial:] - np.arange(len(bundles) - n_initial)
        ) * ROWS_PER_MASK
        leaves[set_bits + take_unchecked(row_offsets, piece_indices)] = take_unchecked(
            nodes[n_initial:], piece_indices
        )
        return leaves.reshape(len(trees), -1)[:, : self.n_rows]


def predict_forest_probability(
    forest: Forest,
    years_scaled: np.ndarray,
    active_features: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Predict each row's probability from its scaled year and active features (see ``set_features``)."""
    block_size = rows_per_block(n_features, forest.year_cuts)
    year_ranks = np.searchsorted(forest.year_cuts, years_scaled)
    sums = np.zeros(len(year_ranks))
    for start in range(0, len(year_ranks), block_size):
        row_slice = slice(start, start + block_size)
        outcomes = SplitOutcomes(
            year_ranks[row_slice], active_features[:, row_slice], n_features
        )
        for trees, node_probs in zip(
            batched(forest.trees, TREES_AT_ONCE), batched(forest.shares, TREES_AT_ONCE)
        ):
            node_probs = np.concatenate(node_probs)
            for leaves in outcomes.leaves(trees):
                sums[row_slice] += take_unchecked(node_probs, leaves)
    return sums / len(forest.trees)


def remap_features(forest: Forest, index_map: np.ndarray) -> Forest:
    """Remap the forest's feature indices using ``index_map``. A binary feature mapped to 0 is treated as never set."""
    trees = []
    for tree in forest.trees:
        feature = np.where(tree.feature == LEAF, LEAF, index_map[tree.feature])
        is_dropped = (tree.feature > YEAR) & (feature == YEAR)
        # A binary feature is at most 1, so a cut of 1 sends every row left.
        trees.append(
            Tree(
                np.where(is_dropped, YEAR + 1, feature),
                np.where(is_dropped, 1, tree.cut),
                tree.depth,
            )
        )
    return forest._replace(trees=trees)


def _field_to_numpy(nodes: pa.StructArray, name: str, fill_value: float) -> np.ndarray:
    return nodes.field(name).fill_null(fill_value).to_numpy()


def _tree_from_nodes(
    nodes: pa.StructArray, year_cuts: np.ndarray
) -> tuple[Tree, np.ndarray]:
    """Deserialize a tree and its per-node engagement rates, both in breadth-first order."""
    feature = _field_to_numpy(nodes, "feature", LEAF)
    threshold = _field_to_numpy(nodes, "threshold", 0)
    children = np.column_stack(
        [
            _field_to_numpy(nodes, "left_node", 0),
            _field_to_numpy(nodes, "right_node", 0),
        ]
    )
    levels = [np.zeros(1, np.intp)]
    while len(split_nodes := levels[-1][feature[levels[-1]] != LEAF]):
        levels.append(children[split_nodes].ravel())
        if sum(map(len, levels)) > len(nodes) or levels[-1].max() >= len(nodes):
            raise MalformedInputError("the nodes of a stored tree don't form a tree")
    order = np.concatenate(levels)
    cut = np.where(
        feature == YEAR,
        np.searchsorted(year_cuts, threshold),
        np.floor(threshold.clip(-1, 1)),
    )
    return (
        Tree(feature[order], cut[order].astype(np.int32), len(levels) - 1),
        _field_to_numpy(nodes, "leaf_share", 0)[order],
    )


def forest_from_arrow(trees: pa.ListArray) -> Forest:
    """Deserialize a forest from lists of ``NODE_TYPE``, each with the root first and the other nodes in any order."""
    nodes = trees.flatten()
    year_cuts = np.unique(
        _field_to_numpy(nodes, "threshold", 0)[
            _field_to_numpy(nodes, "feature", LEAF) == YEAR
        ]
    )
    parsed_trees = [_tree_from_nodes(tree.values, year_cuts) for tree in trees]
    return Forest(
        [tree for tree, _ in parsed_trees],
        [node_probs for _, node_probs in parsed_trees],
        year_cuts,
    )


def forest_to_arrow(forest: Forest) -> pa.ListArray:
    """Serialize a forest to Arrow. Leaves populate only ``leaf_share``; split nodes populate all other fields."""
    feature, cut, left = np.hstack(
        [(tree.feature, tree.cut, tree.left) for tree in forest.trees]
    ).astype(np.int32)
    node_probs = np.concatenate(forest.shares)
    is_leaf = feature == LEAF
    threshold = cut + 0.5
    threshold[feature == YEAR] = forest.year_cuts[cut[feature == YEAR]]
    split_fields = [
        pa.array(values, mask=is_leaf)
        for values in (feature, threshold, left, left + 1)
    ]
    nodes = pa.StructArray.from_arrays(
        [*split_fields, pa.array(node_probs, mask=~is_leaf)], type=NODE_TYPE
    )
    offsets = np.cumsum(
        [0, *(len(tree.feature) for tree in forest.trees)], dtype=np.int32
    )
    return pa.ListArray.from_arrays(offsets, nodes)
