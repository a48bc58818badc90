"""Divisive hierarchical clustering, built level by level so all nodes share each data pass.

Each node is first split along its principal direction (Boley, "Principal direction divisive
partitioning", 1998), and the split is then refined by 2-means. Nodes use binary heap numbering: the
root is 1, and the children of n are 2n and 2n + 1.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, substr, when

from termloom.learning.progress import ConvergenceMonitor
from termloom.learning.sparse import (
    TermBlock,
    one_hot,
    take_per_row,
    random_rows,
    safe_reciprocal,
)
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums, hstack_sums

POWER_ITERATIONS = 3
# Vectors that differ by no more than this are treated as equal and are not split.
EQUALITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cuts:
    """One hyperplane per internal node, starting at node 1. Unsplit nodes have a NaN threshold."""

    normals: TermMatrix
    thresholds: np.ndarray

    def then(self, next_level: "Cuts") -> "Cuts":
        """Return these splits with those of the next level appended."""
        thresholds = np.concatenate([self.thresholds, next_level.thresholds])
        return Cuts(self.normals.beside(next_level.normals), thresholds)


@dataclass(frozen=True)
class ClusterTree:
    """A binary tree of splits, with leaf means and sizes indexed by node number."""

    cuts: Cuts
    means: TermMatrix
    sizes: np.ndarray

    def assign(self, vectors: SparseVectors) -> DataFrame:
        """Return each document's binary leaf ``path`` and squared ``distance`` to the leaf mean."""
        thresholds = self.cuts.thresholds
        squared_norms = self.means.squared_lengths()

        def assign_batch(batch: Batch) -> dict:
            projections, products = np.split(batch.scores(), [len(thresholds)], axis=1)
            leaf = _assign_leaves(projections, thresholds)
            distance = (
                batch.rows.squared_lengths()
                - 2 * take_per_row(products, leaf)
                + squared_norms[leaf]
            )
            return {
                "doc_id": batch.columns["doc_id"],
                "leaf": leaf,
                "distance": distance.clip(0),
            }

        model = self.cuts.normals.beside(self.means)
        assigned_df = vectors.apply(
            model, assign_batch, "doc_id bigint, leaf bigint, distance double"
        )
        return assigned_df.select(
            "doc_id", substr(F.bin("leaf"), lit(2)).alias("path"), "distance"
        )


def fit_tree(
    vectors: SparseVectors, depth: int = 4, tolerance: float = 0.04, seed: int = 0
) -> ClusterTree:
    """Fit a cluster tree by splitting every node with distinct vectors, up to ``depth`` levels.

    At each split, at most a ``tolerance`` fraction of the documents is closer to the sibling's mean.
    """
    sums, sizes = vectors.sum_by_term(
        None, lambda batch: batch.group_sums(np.ones(len(batch.rows), int), 2), 2
    )
    empty_splits = Cuts(sums.map_rows(lambda values: values[:, :0]), np.empty(0))
    tree = ClusterTree(empty_splits, sums.scaled(safe_reciprocal(sizes)), sizes)
    for level in range(depth):
        nodes = np.arange(2**level, 2 ** (level + 1))
        if tree.sizes[nodes].max() < 2:
            break
        fixed_splits = tree.cuts
        monitor = ConvergenceMonitor(f"Level {level} of the tree")
        tree, _ = _recompute_leaves(
            vectors,
            fixed_splits.then(_compute_principal_splits(vectors, tree, nodes, seed)),
            None,
        )
        while True:
            refined, n_reassigned = _recompute_leaves(
                vectors, fixed_splits.then(_compute_bisectors(tree, nodes)), tree.cuts
            )
            if (
                n_reassigned
                <= tolerance * (tree.sizes[2 * nodes] + tree.sizes[2 * nodes + 1])
            ).all():
                break
            tree = refined
            monitor.note(-tree.sizes @ tree.means.squared_lengths())
        tree = _split_near_duplicates(vectors, tree, nodes[tree.sizes[nodes] > 1])
    return tree


def _assign_leaves(projections: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each document's leaf node, given its projections onto the hyperplane normals."""
    node = np.ones(len(projections), np.int64)
    for _ in range(len(thresholds).bit_length()):
        margin = take_per_row(projections, node - 1) - thresholds[node - 1]
        node = np.where(np.isnan(margin), node, 2 * node + (margin > 0))
    return node


def _compute_principal_splits(
    vectors: SparseVectors, tree: ClusterTree, nodes: np.ndarray, seed: int
) -> Cuts:
    """Split each node with a hyperplane through its mean, normal to its principal direction."""
    thresholds = tree.cuts.thresholds

    def project_means(normals: TermMatrix) -> np.ndarray:
        return take_per_row(normals.inner_products(tree.means), nodes)

    def run_power_iteration(normals: TermMatrix) -> TermMatrix:
        centers = project_means(normals)

        def aggregate_batch(batch: Batch) -> Sums:
            tree_projections, projections = np.split(
                batch.scores(), [len(thresholds)], axis=1
            )
            deviations = (projections - centers) * (
                _assign_leaves(tree_projections, thresholds)[:, None] == nodes
            )
            return batch.weighted_sums(deviations)[0], (deviations**3).sum(axis=0)

        sums, skew = vectors.sum_by_term(
            tree.cuts.normals.beside(normals), aggregate_batch, len(nodes)
        )
        # Orient normals toward the longer tail to keep a single outlier away from the boundary.
        return sums.scaled(
            np.copysign(safe_reciprocal(np.sqrt(sums.squared_lengths())), skew)
        )

    normals = tree.means.map_blocks(
        lambda block: random_rows(block.terms, len(nodes), seed)
    )
    for _ in range(POWER_ITERATIONS):
        normals = run_power_iteration(normals)
    return Cuts(normals, project_means(normals) + EQUALITY_TOLERANCE)


def _split_near_duplicates(
    vectors: SparseVectors, tree: ClusterTree, nodes: np.ndarray
) -> ClusterTree:
    """Split each remaining node at the midpoint of the term with the largest weight range.

    Nodes whose vectors are all equal stay unsplit. Ranges preserve differences near
    ``EQUALITY_TOLERANCE`` that vector sums lose to rounding error.
    """
    if not len(nodes):
        return tree
    thresholds = tree.cuts.thresholds.copy()

    def extract_cells(batch: Batch) -> dict:
        leaves = _assign_leaves(batch.scores(), thresholds)[batch.rows.row_of_cells()]
        terms = batch.rows.terms[batch.rows.columns]
        in_nodes = np.isin(leaves, nodes)
        return {
            "node": leaves[in_nodes],
            "term": terms[in_nodes],
            "x": batch.rows.values[in_nodes],
        }

    implicit_zero = when(count("*") < lit(tree.sizes.tolist())[col("node")], 0.0)
    low = least(F.min("x"), implicit_zero)
    high = greatest(F.max("x"), implicit_zero)
    best_splits = (
        vectors.apply(
            tree.cuts.normals, extract_cells, "node bigint, term int, x double"
        )
        .groupBy("node", "term")
        .agg((high - low).alias("extent"), ((high + low) / 2).alias("middle"))
        .filter(col("extent") > EQUALITY_TOLERANCE)
        .groupBy("node")
        .agg(F.max(struct("extent", "term", "middle")))
        .collect()
    )
    if not best_splits:
        return tree
    terms = np.unique([split["term"] for _, split in best_splits])
    axes = np.zeros((len(terms), len(thresholds)))
    for node, (_, term, midpoint) in best_splits:
        axes[terms == term, node - 1], thresholds[node - 1] = 1, midpoint
    axis_normals = TermMatrix.of_block(vectors.spark, TermBlock(terms, axes))
    normals = axis_normals.mixed(1.0, tree.cuts.normals, ~axes.any(axis=0))
    return _recompute_leaves(vectors, Cuts(normals, thresholds), None)[0]


def _compute_bisectors(tree: ClusterTree, nodes: np.ndarray) -> Cuts:
    """Return the perpendicular bisector of the two child means for each node."""
    left, right = 2 * nodes, 2 * nodes + 1
    normals = tree.means.map_rows(lambda means: means[:, right] - means[:, left])
    projections = normals.inner_products(tree.means)
    midpoints = (take_per_row(projections, left) + take_per_row(projections, right)) / 2
    return Cuts(normals, np.where(tree.sizes[right] > 0, midpoints, np.nan))


def _recompute_leaves(
    vectors: SparseVectors, splits: Cuts, prev_splits: Cuts | None
) -> tuple[ClusterTree, np.ndarray]:
    """Recompute leaf means and sizes for ``splits``.

    Returns the tree and, per last-level node, the reassignment count relative to ``prev_splits``.
    """
    thresholds = splits.thresholds
    prev_thresholds = (prev_splits or splits).thresholds
    nodes = np.arange((len(thresholds) + 1) // 2, len(thresholds) + 1)
    width = 2 * (len(thresholds) + 1)

    def aggregate_batch(batch: Batch) -> Sums:
        projections = batch.scores()
        leaf = _assign_leaves(projections, thresholds)
        prev_leaf = _assign_leaves(
            projections[:, -len(prev_thresholds) :], prev_thresholds
        )
        reassigned = (leaf != prev_leaf)[:, None] & (leaf[:, None] // 2 == nodes)
        return hstack_sums(
            batch.group_sums(leaf, width), batch.counts_only(reassigned.sum(axis=0))
        )

    model = (
        splits.normals.beside(prev_splits.normals) if prev_splits else splits.normals
    )
    sums, totals = vectors.sum_by_term(model, aggregate_batch, width + len(nodes))

    # Undo any split with an empty child and merge its documents back into the parent node.
    unsplit_nodes = nodes[(totals[2 * nodes] == 0) | (totals[2 * nodes + 1] == 0)]
    node_to_leaf = np.arange(width)
    node_to_leaf[2 * unsplit_nodes] = node_to_leaf[2 * unsplit_nodes + 1] = (
        unsplit_nodes
    )
    merge_matrix = one_hot(node_to_leaf, width)
    sizes = totals[:width] @ merge_matrix
    means = sums.map_rows(
        lambda values: values[:, :width] @ (merge_matrix * safe_reciprocal(sizes))
    )
    pruned_thresholds = np.where(
        np.isin(np.arange(1, len(thresholds) + 1), unsplit_nodes), np.nan, thresholds
    )
    return (
        ClusterTree(Cuts(splits.normals, pruned_thresholds), means, sizes),
        totals[width:],
    )
