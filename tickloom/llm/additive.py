"""A generalised additive classifier with pairwise interactions, trained by cyclic boosting.

A row's log-odds are a sum of lookup table entries, with one table per feature and per selected
feature pair. Training cycles through the tables, fits a shallow tree to the residuals over each
table's bins, and adds the tree scaled by the learning rate. See Lou et al., "Accurate Intelligible
Models with Pairwise Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_REGULARIZATION = 1.0


@dataclass
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, rows: np.ndarray, features: tuple[int, ...], bins: int) -> "Term":
        """Create a zero-initialised term. Half the bin edges are quantiles, half evenly spaced."""
        fractions = np.linspace(0, 1, bins // 2 + 1)[1:-1]
        edges = [
            np.union1d(
                np.quantile(values, fractions),
                values.min() + fractions * np.ptp(values),
            )
            for values in rows.T[list(features)]
        ]
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, rows[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose intercept and terms sum to the log-odds of the positive class."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        pairs: int = 6,
        cycles: int = 160,
        learning_rate: float = 0.05,
        bins: int = 128,
        pair_bins: int = 24,
    ) -> "AdditiveModel":
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        With an empty training set, the model always predicts 0.5.
        """
        model = cls(
            float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))), []
        )
        if not len(rows):
            return model
        features = range(rows.shape[1])
        main_effects = [Term.blank(rows, (feature,), bins) for feature in features]
        model._boost(main_effects, rows, labels, cycles, learning_rate)

        grad_hess = _compute_gradients_and_hessians(model.log_odds(rows), labels)
        candidates = [
            Term.blank(rows, pair, pair_bins) for pair in combinations(features, 2)
        ]
        candidates.sort(
            key=lambda term: -_fit_interaction_tree(
                _build_gradient_histogram(term, term.cells(rows), grad_hess)
            )[0]
        )
        model._boost(candidates[:pairs], rows, labels, cycles, learning_rate)
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus the contribution of every term."""
        total = np.full(len(rows), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(rows))
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.log_odds(rows))

    def _boost(self, terms, rows, labels, cycles: int, learning_rate: float) -> None:
        log_odds = self.log_odds(rows)
        cells_per_term = [term.cells(rows) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_per_term):
                histogram = _build_gradient_histogram(
                    term, cells, _compute_gradients_and_hessians(log_odds, labels)
                )
                tree = (
                    _fit_single_feature_tree(histogram)
                    if term.table.ndim == 1
                    else _fit_interaction_tree(histogram)[1]
                )
                term.table += learning_rate * tree
                log_odds += learning_rate * tree.take(cells)
        self.terms += terms


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _build_gradient_histogram(term: Term, cells: np.ndarray, grad_hess) -> np.ndarray:
    """Sum the gradients and Hessians per table cell, stacked along the first axis."""
    sums = [np.bincount(cells, values, term.table.size) for values in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_value(histogram: np.ndarray) -> float:
    return histogram[0].sum() / (histogram[1].sum() + _L2_REGULARIZATION)


def _leaf_gain(histogram: np.ndarray) -> np.ndarray:
    return histogram[0] ** 2 / (histogram[1] + _L2_REGULARIZATION)


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last axis."""
    left_sums = histogram.cumsum(axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _find_best_split(gains: np.ndarray) -> int:
    """Return the number of bins left of the best split. Ties, as in empty bins, use the middle."""
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2] + 1


def _fit_single_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or histogram.shape[1] < 2:
        return np.full(histogram.shape[1], _leaf_value(histogram))
    children = np.split(
        histogram, [_find_best_split(_compute_split_gains(histogram))], axis=1
    )
    return np.concatenate(
        [_fit_single_feature_tree(child, depth - 1) for child in children]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits on one feature, then the other."""
    gain, values = _fit_row_first_tree(histogram)
    transposed_gain, transposed_values = _fit_row_first_tree(histogram.swapaxes(1, 2))
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _fit_row_first_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    left_sums = histogram.cumsum(axis=1)
    gains = _compute_split_gains(left_sums).max(axis=1) + _compute_split_gains(
        left_sums[:, -1:] - left_sums
    ).max(axis=1)
    children = np.split(histogram, [_find_best_split(gains)], axis=1)
    values = [
        np.tile(_fit_single_feature_tree(child.sum(axis=1), 1), (child.shape[1], 1))
        for child in children
    ]
    return gains.max(), np.concatenate(values)
