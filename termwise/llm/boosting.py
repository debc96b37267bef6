"""Gradient-boosted trees trained on a bounded sample and compiled to SQL for scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A tree node that routes feature values <= `bound` to `low` and the rest to `high`.

    Leaves are represented as floats.
    """

    feature: int
    bound: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log-odds. Features are small non-negative integers."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit trees sequentially, each as a Newton step on the current ensemble's logistic loss."""
        ensemble, margins = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(
                    features,
                    learning_rate * (labels - probs),
                    probs * (1 - probs),
                    depth,
                )
            )
            margins += _predict_tree(ensemble[-1], features)
        return cls(tuple(ensemble))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features_expr: str) -> str:
        """Return a SQL expression that computes `margins` from a feature array."""
        return " + ".join(_tree_to_sql(tree, features_expr) for tree in self.trees)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(weights[0]), float(weights[1])


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return np.square(residual_sum) / (hessian_sum + 1)

    best_score = score_leaf(residuals.sum(), hessians.sum()) + 1e-6
    best_split = None
    for feature_idx, values in enumerate(features.T if depth else ()):
        cum_resid, cum_hess = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        scores = score_leaf(cum_resid, cum_hess) + score_leaf(
            cum_resid[-1] - cum_resid, cum_hess[-1] - cum_hess
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature_idx, int(scores.argmax()))
    if best_split is None:
        return float(residuals.sum() / (hessians.sum() + 1))
    low_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (low_mask, ~low_mask)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    low_mask = features[:, tree.feature] <= tree.bound
    return np.where(
        low_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}d"
    children_sql = f"{_tree_to_sql(tree.low, features_expr)}, {_tree_to_sql(tree.high, features_expr)}"
    return f"if({features_expr}[{tree.feature}] <= {tree.bound}, {children_sql})"
