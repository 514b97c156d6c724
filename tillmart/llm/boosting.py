"""Gradient-boosted trees that are fitted on a bounded sample and then applied with built-in functions."""

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NODE_FIELDS = "feature: int, value: double, low: int, high: int"


class Split(NamedTuple):
    """A branch of a tree. A leaf is the number that it adds to the log odds."""

    feature: int
    at_most: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


@dataclass(frozen=True)
class BoostingConfig:
    """How trees are grown. Each sees a random ``feature_share`` of the features, so none is relied on alone."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    feature_share: float = 0.7
    bins: int = 32
    penalty: float = 1.0
    min_gain: float = 0.5
    seed: int = 0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities with these log odds."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _evaluate_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_low, _evaluate_tree(tree.low, features), _evaluate_tree(tree.high, features)
    )


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """The sum of the trees for each row of features."""
    return sum(
        (_evaluate_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def _flatten_tree(tree: Tree, first: int = 0) -> list[dict]:
    """A tree as a list in which a branch names the places of its two sides, and a leaf names its own place twice."""
    if not isinstance(tree, Split):
        return [{"feature": 0, "value": tree, "low": first, "high": first}]
    low = _flatten_tree(tree.low, first + 1)
    branch = {
        "feature": tree.feature,
        "value": tree.at_most,
        "low": first + 1,
        "high": first + 1 + len(low),
    }
    return [branch, *low, *_flatten_tree(tree.high, branch["high"])]


def _tree_depth(tree: Tree) -> int:
    return (
        1 + max(_tree_depth(tree.low), _tree_depth(tree.high))
        if isinstance(tree, Split)
        else 0
    )


def log_odds_column(trees: list[Tree], features: Column) -> Column:
    """The same sum for an array of features. The trees are one literal, so the plan does not grow with the model."""
    trees = [0.0, *trees]
    forest = F.from_json(
        F.lit(json.dumps(list(map(_flatten_tree, trees)))),
        f"array<array<struct<{_NODE_FIELDS}>>>",
    )
    levels = F.array_repeat(F.lit(0), max(map(_tree_depth, trees)))

    def add_tree(total: Column, nodes: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return nodes[
                F.when(features[node.feature] <= node.value, node.low).otherwise(
                    node.high
                )
            ]

        return total + F.aggregate(levels, nodes[0], descend).value

    return F.aggregate(forest, F.lit(0.0), add_tree)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingConfig = BoostingConfig(),
) -> list[Tree]:
    """Fit trees to 0/1 labels, each by one Newton step on the log loss. Without rows there are no trees."""
    if not len(labels):
        return []
    random = np.random.default_rng(boosting.seed)
    width = features.shape[1]
    edges = np.quantile(
        features, np.linspace(0, 1, boosting.bins), axis=0, method="lower"
    ).T
    bins = (features[:, :, None] > edges).sum(axis=2)
    cells = bins + boosting.bins * np.arange(width)

    def worth(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        return slope**2 / (curve + boosting.penalty)

    def grow(
        rows: np.ndarray,
        slopes: np.ndarray,
        curves: np.ndarray,
        usable: np.ndarray,
        depth: int,
    ) -> Tree:
        slope = slopes[rows].sum()
        curve = curves[rows].sum()
        leaf = float(-boosting.learning_rate * slope / (curve + boosting.penalty))
        if not depth:
            return leaf
        low_slope, low_curve = (
            np.bincount(cells[rows].ravel(), np.repeat(values[rows], width), edges.size)
            .reshape(edges.shape)
            .cumsum(1)
            for values in (slopes, curves)
        )
        gains = (
            worth(low_slope, low_curve)
            + worth(slope - low_slope, curve - low_curve)
            - worth(slope, curve)
        )
        gains[~usable] = 0
        feature, edge = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, edge] < boosting.min_gain:
            return leaf
        is_low = bins[rows, feature] <= edge
        sides = (
            grow(side, slopes, curves, usable, depth - 1)
            for side in (rows[is_low], rows[~is_low])
        )
        return Split(int(feature), float(edges[feature, edge]), *sides)

    trees, total = [], np.zeros(len(labels))
    for _ in range(boosting.trees):
        believed, usable = (
            logistic(total),
            random.random(width) < boosting.feature_share,
        )
        trees.append(
            grow(
                np.arange(len(labels)),
                believed - labels,
                believed * (1 - believed),
                usable,
                boosting.depth,
            )
        )
        total += _evaluate_tree(trees[-1], features)
    return trees


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and intercept that turn held-out scores into calibrated log odds. See Platt (1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(50):
        believed = logistic(inputs @ weights)
        curvature = (inputs.T * believed * (1 - believed)) @ inputs + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(curvature, inputs.T @ (believed - targets))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The least threshold from one half up such that the rows above it have the wanted precision."""
    steps = [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]
    return next(
        step for step in steps if (labels[probabilities > step] - precision).sum() >= 0
    )
