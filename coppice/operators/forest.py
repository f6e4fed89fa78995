"""A fitted random forest with vectorised inference over a batch of rows within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

TIE_TOLERANCE = 1e-9
_NODES_PER_STEP = 12_000


class Node(NamedTuple):
    """A tree node with per-class training row ``counts``. Other fields are None for a leaf."""

    counts: tuple[int, ...]
    feature: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


Tree = tuple[Node, ...]


class _FlattenedTrees:
    """Trees stored as flat arrays, so each step advances all rows one level in every tree.

    Leaves point to themselves, so rows that reach a leaf early remain there.
    """

    def __init__(self, trees: Sequence[Tree]):
        nodes = [node for tree in trees for node in tree]
        self.roots = np.cumsum([0, *map(len, trees[:-1])])
        self.feature = np.array([node.feature or 0 for node in nodes])
        self.threshold = np.array([node.threshold or 0.0 for node in nodes])
        self.children = np.array(
            [
                root + child
                for root, tree in zip(self.roots, trees)
                for i, node in enumerate(tree)
                for child in (
                    (i, i) if node.is_leaf else (node.left_node, node.right_node)
                )
            ]
        )
        counts = np.array([node.counts for node in nodes], dtype=float)
        self.shares = counts / counts.sum(axis=1, keepdims=True)
        self.depth = max(
            node_no.bit_length() - 1
            for tree in trees
            for node_no, _ in heap_order(tree)
        )

    def paths(self, values: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield node indices by level, tree and row, in batches sized to fit the CPU cache."""
        n_batches = 1 + len(values) * len(self.roots) // _NODES_PER_STEP
        for batch in np.array_split(values, n_batches):
            offsets = np.arange(len(batch)) * values.shape[1]
            path = [nodes := self.roots[:, None].repeat(len(batch), axis=1)]
            for _ in range(self.depth):
                goes_right = batch.take(
                    offsets + self.feature.take(nodes)
                ) > self.threshold.take(nodes)
                path.append(nodes := self.children.take(2 * nodes + goes_right))
            yield path

    def leaf_shares(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf class probabilities by tree and row, in the same batches as ``paths``."""
        return (self.shares.take(path[-1], axis=0) for path in self.paths(values))


def heap_order(
    tree: Tree, index: int = 0, node_no: int = 1
) -> Iterator[tuple[int, Node]]:
    """Yield ``(node_no, node)`` pairs, where the root is 1 and node k has children 2k and 2k+1."""
    node = tree[index]
    yield node_no, node
    if not node.is_leaf:
        yield from heap_order(tree, node.left_node, 2 * node_no)
        yield from heap_order(tree, node.right_node, 2 * node_no + 1)


def argmax_class(probabilities: np.ndarray) -> np.ndarray:
    """Return the first class within tolerance of the max, so summation order cannot break ties."""
    max_probability = probabilities.max(axis=-1, keepdims=True)
    return (probabilities >= max_probability - TIE_TOLERANCE).argmax(axis=-1)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that predicts one of ``classes`` from the features in ``signature``.

    Methods take a matrix of finite values with one column per feature. A row follows the left
    branch when its value is less than or equal to the threshold.
    """

    signature: tuple[str, ...]
    classes: tuple[str, ...]
    trees: tuple[Tree, ...]

    @cached_property
    def _walker(self) -> _FlattenedTrees:
        return _FlattenedTrees(self.trees)

    def thresholds(self) -> list[list[float]]:
        """Return the distinct split thresholds for each feature, in ascending order."""
        thresholds_by_feature = [set() for _ in self.signature]
        for tree in self.trees:
            for node in tree:
                if not node.is_leaf:
                    thresholds_by_feature[node.feature].add(node.threshold)
        return [
            sorted(feature_thresholds) for feature_thresholds in thresholds_by_feature
        ]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities, averaged over all trees."""
        return np.concatenate(
            [probs.mean(axis=0) for probs in self._walker.leaf_shares(values)]
        )

    def predict(self, values: np.ndarray) -> np.ndarray:
        return np.array(self.classes, dtype=object)[
            argmax_class(self.probabilities(values))
        ]

    def staged_classes(self, values: np.ndarray) -> np.ndarray:
        """Return predicted class indices after each successive tree, one array row per stage."""
        n_trees = np.arange(1, len(self.trees) + 1)[:, None, None]
        stages = (
            probs.cumsum(axis=0) / n_trees for probs in self._walker.leaf_shares(values)
        )
        return np.concatenate([argmax_class(stage) for stage in stages], axis=1)

    def explain(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's predicted class index, baseline and feature contributions.

        The baseline is the predicted class's mean probability at the roots. Each split on a
        decision path attributes the change in that class's probability to the split feature.
        """
        flat_trees = self._walker
        n_features = len(self.signature)
        predictions, contributions = [], []
        for path in flat_trees.paths(values):
            predicted = argmax_class(
                flat_trees.shares.take(path[-1], axis=0).mean(axis=0)
            )
            nodes = np.stack(path)
            deltas = np.diff(flat_trees.shares[nodes, predicted], axis=0)
            indices = np.arange(len(predicted)) * n_features + flat_trees.feature.take(
                nodes[:-1]
            )
            predictions.append(predicted)
            contributions.append(
                np.bincount(
                    indices.ravel(), deltas.ravel(), len(predicted) * n_features
                )
            )
        predictions = np.concatenate(predictions)
        baseline = flat_trees.shares[flat_trees.roots].mean(axis=0)[predictions]
        return (
            predictions,
            baseline,
            np.concatenate(contributions).reshape(-1, n_features) / len(self.trees),
        )

    def extended_by(self, other: Forest) -> Forest:
        if (self.signature, self.classes) != (other.signature, other.classes):
            raise ValueError(
                "Only forests with the same signature and classes can be combined."
            )
        return replace(self, trees=self.trees + other.trees)
