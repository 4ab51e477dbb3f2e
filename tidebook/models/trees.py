"""Array representation of regression trees fitted by MLlib.

MLlib models cannot be truncated, concatenated or called from inside a Python task. Early stopping needs truncation
and concatenation, and the recursive forecast needs to predict inside a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel

# Matches a split or a leaf in MLlib's debug string, which lists nodes in preorder.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble stored as arrays of shape (trees, nodes), with each root at node index 0.

    A row goes `left` if its `feature` is at most the `threshold`. A leaf points to itself and holds a `value`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def blank(cls, num_trees: int, depth: int) -> BoostedTrees:
        """Allocate trees that predict 0, each sized for a full binary tree of the given depth."""
        num_nodes = 2 ** (depth + 1) - 1
        feature, left, right = np.zeros((3, num_trees, num_nodes), dtype=np.int64)
        threshold, value = np.zeros((2, num_trees, num_nodes))
        return cls(feature, threshold, left, right, value, depth)

    @property
    def rounds(self) -> int:
        return len(self.value)

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of leaf nodes. Each tree's leaves are ordered from left to right."""
        return self.left == np.arange(self.left.shape[1])

    def first(self, rounds: int) -> BoostedTrees:
        """Return the model truncated to its first `rounds` trees."""
        return BoostedTrees(*(array[:rounds] for array in self._arrays), self.depth)

    def followed_by(self, other: BoostedTrees) -> BoostedTrees:
        return BoostedTrees(
            *map(np.concatenate, zip(self._arrays, other._arrays, strict=True)),
            self.depth,
        )

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf node index of every row, one tree at a time."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        for feature, threshold, left, right, _ in zip(*self._arrays, strict=True):
            children = np.column_stack([right, left]).ravel()
            node = np.zeros_like(row_offsets)
            for _ in range(self.depth):
                node = children[
                    2 * node
                    + (flat_features[row_offsets + feature[node]] <= threshold[node])
                ]
            yield node

    def contributions(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the prediction of every row."""
        return (
            value[leaf]
            for value, leaf in zip(self.value, self.leaves(features), strict=True)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sum(self.contributions(features))

    @property
    def _arrays(self) -> tuple[np.ndarray, ...]:
        return self.feature, self.threshold, self.left, self.right, self.value


def export_trees(model: RandomForestRegressionModel) -> BoostedTrees:
    """Parse a forest's nodes from its debug string, which has full numeric precision and needs no Spark job."""
    tree_strings = model.toDebugString.split("  Tree ")[1:]
    trees = BoostedTrees.blank(len(tree_strings), model.getMaxDepth())
    for tree, tree_string in enumerate(tree_strings):
        parent_stack = []
        for node, (feature, threshold, prediction) in enumerate(
            _NODE_PATTERN.findall(tree_string)
        ):
            if feature:
                trees.feature[tree, node], trees.threshold[tree, node] = int(
                    feature
                ), float(threshold)
                trees.left[tree, node] = node + 1
                parent_stack.append(node)
            else:
                trees.left[tree, node] = trees.right[tree, node] = node
                trees.value[tree, node] = float(prediction)
                if parent_stack:
                    trees.right[tree, parent_stack.pop()] = node + 1
    return trees
