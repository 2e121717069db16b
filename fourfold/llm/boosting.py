"""Gradient-boosted trees (Friedman, 2001): fitted on a bounded sample, applied as a column expression."""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, from_json, get, lit, sequence

from fourfold.llm.kernels.terms import sigmoid

LEAF_PENALTY = 1.0
CALIBRATION_STEPS = 200

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, cut: array<double>, leaf: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. Node n leads to 2n + 2 if its feature is above its cut."""

    feature: list[int]
    cut: list[float]
    leaf: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        node = np.zeros(len(features), dtype=int)
        rows = np.arange(len(features))
        for _ in range(len(self.cut).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, np.take(self.feature, node)]
                    > np.take(self.cut, node)
                )
            )
        return np.take(self.leaf, node - len(self.cut))


@dataclass(frozen=True)
class BoostedTrees:
    """The probability of a row is the sigmoid of `slope` times its leaves' sum, plus `offset`."""

    trees: list[Tree]
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(features) + self.offset)

    def probability(self, features: Column) -> Column:
        """`probabilities` of an array of doubles, in built-in expressions."""
        n_inner = len(self.trees[0].cut)

        def leaf_of(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (
                        get(features, get(tree.feature, node)) > get(tree.cut, node)
                    ).cast("int")
                )

            levels = sequence(lit(1), lit(n_inner.bit_length()))
            return get(tree.leaf, aggregate(levels, lit(0), descend) - n_inner)

        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )
        margin = aggregate(trees, lit(0.0), lambda so_far, tree: so_far + leaf_of(tree))
        return 1 / (1 + exp(-(self.slope * margin + self.offset)))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Platt scaling (Platt, 1999) on rows that the trees have not seen."""
        n_true = labels.sum()
        n_false = len(labels) - labels.sum()
        targets = np.where(labels, (n_true + 1) / (n_true + 2), 1 / (n_false + 2))
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        # A quarter of the Gram matrix bounds the curvature, so each step is sure to improve the fit.
        step = np.linalg.pinv(design.T @ design / 4)
        line = np.array([1.0, 0.0])
        for _ in range(CALIBRATION_STEPS):
            line -= step @ design.T @ (sigmoid(design @ line) - targets)
        return replace(self, slope=float(line[0]), offset=float(line[1]))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.4,
) -> BoostedTrees:
    """Minimize the logistic loss, with a Newton step in every leaf."""
    columns = [np.unique(column, return_inverse=True) for column in features.T]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        belief = sigmoid(margins)
        trees.append(
            _grow_tree(columns, belief - labels, belief * (1 - belief), depth, rate)
        )
        margins += trees[-1].predict(features)
    return BoostedTrees(trees)


def _grow_tree(
    columns: list[tuple[np.ndarray, np.ndarray]],
    gradient: np.ndarray,
    curvature: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Split all nodes of a level at once. A column is its distinct values and each row's index in them."""
    node, features, cuts = np.zeros(len(gradient), dtype=int), [], []
    for level in range(depth):
        gains = [
            _split_gains(node, 1 << level, *column, gradient, curvature)
            for column in columns
        ]
        goes_right = np.zeros(len(node), dtype=bool)
        for parent, feature in enumerate(
            np.argmax([gain.max(axis=1) for gain in gains], axis=0).tolist()
        ):
            (values, index), best = columns[feature], gains[feature][parent].argmax()
            goes_right |= (node == parent) & (index > best)
            features.append(feature)
            cuts.append(
                float(values[best : best + 2].mean())
                if best + 1 < len(values)
                else float(np.finfo(float).max)
            )
        node = 2 * node + goes_right
    sums = [np.bincount(node, values, 1 << depth) for values in (gradient, curvature)]
    return Tree(features, cuts, (-rate * sums[0] / (sums[1] + LEAF_PENALTY)).tolist())


def _split_gains(
    node: np.ndarray,
    n_nodes: int,
    values: np.ndarray,
    index: np.ndarray,
    gradient: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """For each node, the worth of a cut after each of a column's values."""
    pull, mass = (
        np.bincount(node * len(values) + index, each, n_nodes * len(values))
        .reshape(n_nodes, -1)
        .cumsum(axis=1)
        for each in (gradient, curvature)
    )
    return pull**2 / (mass + LEAF_PENALTY) + (pull[:, -1:] - pull) ** 2 / (
        mass[:, -1:] - mass + LEAF_PENALTY
    )
