"""NumPy kernels that run inside Spark tasks: grow one isolation tree, walk a forest.

This module imports only NumPy and pandas and is shipped to Python workers by
value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

# Euler-Mascheroni constant as used by the average path length c(k).
EULER_GAMMA = 0.5772156649
#: Walks of a row through a tree that are made at the same time; their places fit a processor's cache.
WALKS_AT_ONCE = 100_000


def average_path_length(k):
    """c(k): mean path length of an unsuccessful search in a binary search tree of k keys.

    0 for k <= 1, 1 for k == 2, else 2 (ln(k - 1) + gamma) - 2 (k - 1) / k.
    Works on scalars and NumPy arrays.
    """
    k = np.asarray(k, dtype=np.float64)
    safe = np.where(k > 2, k, 3.0)
    general = 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe
    out = np.where(k > 2, general, np.where(k == 2, 1.0, 0.0))
    return out if out.ndim else float(out)


def depth_limit(sample_size: int) -> int:
    """Depth cap of a tree grown on ``sample_size`` rows: ceil(log2(max(psi, 2)))."""
    return int(math.ceil(math.log2(max(sample_size, 2))))


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree on the rows of ``x``.

    At each node a feature is drawn uniformly among those not constant there,
    and a split uniformly between that feature's minimum and maximum there;
    rows with value <= split go left (node 2n), the rest right (2n + 1).
    Growth stops at one row, at identical rows or at ``max_depth``.
    Returns parallel lists (node_id, depth, size, feature_index or -1, split or nan).
    """
    node_ids, depths, sizes, feats, splits = [], [], [], [], []
    stack = [(1, 0, np.arange(x.shape[0]))]
    while stack:
        node, depth, idx = stack.pop()
        size = idx.shape[0]
        feature, split = -1, np.nan
        if size > 1 and depth < max_depth:
            sub = x[idx]
            lo = sub.min(axis=0)
            hi = sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if candidates.size:
                feature = int(candidates[rng.integers(candidates.size)])
                split = float(rng.uniform(lo[feature], hi[feature]))
                if split >= hi[feature]:
                    split = float(lo[feature])
                go_left = sub[:, feature] <= split
                stack.append((2 * node + 1, depth + 1, idx[~go_left]))
                stack.append((2 * node, depth + 1, idx[go_left]))
        node_ids.append(node)
        depths.append(depth)
        sizes.append(size)
        feats.append(feature)
        splits.append(split)
    return node_ids, depths, sizes, feats, splits


def tree_grower(feature_names, seed: int, max_depth: int, vector: str | None = None):
    """A function for ``groupBy('tree_id').applyInPandas``: one group in, its node rows out.

    Rows arrive with ``tree_id``, ``pool_rank`` and the feature columns, or one
    array column ``vector`` that holds all features. They are sorted by rank first, so the tree depends only on (seed, tree_id, sample).
    """
    names = list(feature_names)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pool_rank", kind="mergesort")
        tree_id = int(pdf["tree_id"].iloc[0])
        x = np.stack(pdf[vector].to_list()) if vector else pdf[names].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, tree_id])
        node_ids, depths, sizes, feats, splits = grow_tree(x, rng, max_depth)
        return pd.DataFrame(
            {
                "tree_id": np.full(len(node_ids), tree_id, dtype=np.int32),
                "node_id": np.asarray(node_ids, dtype=np.int64),
                "depth": np.asarray(depths, dtype=np.int32),
                "size": np.asarray(sizes, dtype=np.int32),
                "feature": [names[f] if f >= 0 else None for f in feats],
                "split": np.asarray(splits, dtype=np.float64),
            }
        )

    return grow


def pack_forest(tree_ids, node_ids, depths, sizes, feature_idx, splits, n_trees: int):
    """Compact arrays of a forest for :func:`forest_scores`.

    Nodes of all trees are numbered 0..K-1 in (tree, node id) order, so the
    children 2n and 2n + 1 of a node are neighbours: right = left + 1. Each node
    stores its feature index, split, left child and the leaf value
    depth + c(size). A leaf points to itself with a split of +inf, so a fixed
    number of steps (the deepest leaf) takes every row to its leaf without
    masking. Returns (feature, split, left, right, leaf_value, roots, steps).
    """
    tree_ids = np.asarray(tree_ids, dtype=np.int64)
    node_ids = np.asarray(node_ids, dtype=np.int64)
    order = np.lexsort((node_ids, tree_ids))
    tree_ids, node_ids = tree_ids[order], node_ids[order]
    depths = np.asarray(depths, dtype=np.int64)[order]
    sizes = np.asarray(sizes, dtype=np.float64)[order]
    feat = np.asarray(feature_idx, dtype=np.int64)[order]
    split = np.asarray(splits, dtype=np.float64)[order]
    k = node_ids.size
    position = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(tree_ids, node_ids))}
    left = np.arange(k, dtype=np.int64)
    right = np.arange(k, dtype=np.int64)
    for i in np.flatnonzero(feat >= 0):
        t, n = int(tree_ids[i]), int(node_ids[i])
        left[i] = position[(t, 2 * n)]
        right[i] = position[(t, 2 * n + 1)]
    leaf = feat < 0
    feature = np.where(leaf, 0, feat).astype(np.int64)
    # A row goes left only when its value is <= the split; with no split at an
    # inner node that never holds, so -inf sends every row right.
    split = np.where(leaf, np.inf, np.where(np.isnan(split), -np.inf, split))
    leaf_value = depths.astype(np.float64) + average_path_length(sizes)
    if not np.array_equal(right[feat >= 0], left[feat >= 0] + 1):
        raise ValueError("children of a node must be numbered 2n and 2n + 1")
    roots = np.array([position[(t, 1)] for t in range(n_trees)], dtype=np.int64)
    steps = int(depths[leaf].max()) if leaf.any() else 0
    return feature, split, left, right, leaf_value, roots, steps


def forest_scores(x: np.ndarray, packed, sample_size: int) -> np.ndarray:
    """Isolation Forest scores of the rows of ``x``: -2 ** (-mean path length / c(psi)).

    All trees are walked at once, one level per step, with gathers only, for so
    many rows at a time that memory does not grow with the rows of a call.
    Path lengths are summed in tree order, so a row always gets the same
    score. Lower is more anomalous.
    """
    feature, split, left, right, leaf_value, roots, steps = packed
    n, width = x.shape
    n_trees = roots.size
    if n == 0:
        return np.empty(0, dtype=np.float64)
    # A missing value is not <= any split, so it goes right: +inf does the same
    # and still stays put at a leaf (whose split is +inf).
    x = np.asarray(x, dtype=np.float64)
    x = np.ascontiguousarray(np.where(np.isnan(x), np.inf, x))
    total = np.empty(n, dtype=np.float64)
    block = max(1, WALKS_AT_ONCE // n_trees)
    for first in range(0, n, block):
        rows = x[first : first + block]
        row_base = np.repeat(np.arange(len(rows), dtype=np.int64) * width, n_trees)
        node = np.tile(roots, len(rows))
        for _ in range(steps):
            value = rows.ravel()[row_base + feature[node]]
            node = left[node] + (value > split[node])
        path = leaf_value[node].reshape(len(rows), n_trees)
        found = path[:, 0].copy()
        for t in range(1, n_trees):
            found += path[:, t]
        total[first : first + block] = found
    norm = average_path_length(float(sample_size))
    if norm == 0:
        return np.full(n, -0.5)
    return -np.power(2.0, -(total / n_trees) / norm)
