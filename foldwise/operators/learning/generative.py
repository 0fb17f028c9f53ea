"""Naive Bayes and discriminant analysis, fitted for all splits from per-class sums computed in one pass."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.operators.learning.configs import FitSpec
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.models import ArrayModel

SummaryFunction = Callable[[np.ndarray], np.ndarray]

VARIANCE_FLOOR = 1e-9
COVARIANCE_RIDGE = 1e-6


@dataclass(frozen=True)
class GaussianNaiveBayes(ArrayModel):
    """Naive Bayes model with normally distributed features. Row 0 of each array corresponds to class 0."""

    prior_log_odds: float
    means: np.ndarray
    variances: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to the log odds."""
        negative, positive = (
            np.log(variance) + (features - mean) ** 2 / variance
            for mean, variance in zip(self.means, self.variances)
        )
        return (negative - positive) / 2

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.prior_log_odds + self.evidence(features).sum(axis=1)


@dataclass(frozen=True)
class BernoulliNaiveBayes(ArrayModel):
    """Naive Bayes model with features binarized at 0. `on` holds the per-class probabilities of a positive value."""

    prior_log_odds: float
    on: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        log_ratio_on = np.log(self.on[1] / self.on[0])
        log_ratio_off = np.log((1 - self.on[1]) / (1 - self.on[0]))
        return self.prior_log_odds + np.where(
            features > 0, log_ratio_on, log_ratio_off
        ).sum(axis=1)


@dataclass(frozen=True)
class GaussianDiscriminant(ArrayModel):
    """Discriminant model with one multivariate normal per class, defined by its mean and whitening matrix."""

    offset: float
    means: np.ndarray
    whiteners: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        negative, positive = (
            (np.einsum("ij,kj->ik", features - mean, whitening_matrix) ** 2).sum(axis=1)
            for mean, whitening_matrix in zip(self.means, self.whiteners)
        )
        return self.offset + (negative - positive) / 2


def train_gaussian_bayes(
    data: FoldedExamples, fits: Sequence[FitSpec]
) -> list[GaussianNaiveBayes]:
    """Fit Gaussian naive Bayes from each class's frequency (the prior), feature means and population variances."""
    models = []
    for counts, sums in _compute_class_sums(data, fits, _sums_and_squared_sums):
        means, mean_squares = np.split(sums / counts[:, None], 2, axis=1)
        models.append(
            GaussianNaiveBayes(
                _prior_log_odds(counts),
                means,
                np.maximum(mean_squares - means**2, 0) + VARIANCE_FLOOR,
            )
        )
    return models


def train_bernoulli_bayes(
    data: FoldedExamples, fits: Sequence[FitSpec]
) -> list[BernoulliNaiveBayes]:
    """Fit Bernoulli naive Bayes with Laplace (add-one) smoothing."""
    class_sums = _compute_class_sums(data, fits, _count_positive_values)
    return [
        BernoulliNaiveBayes(
            _prior_log_odds(counts), (n_positive + 1) / (counts[:, None] + 2)
        )
        for counts, n_positive in class_sums
    ]


def train_discriminant(
    data: FoldedExamples, fits: Sequence[FitSpec], pooled: bool = True
) -> list[GaussianDiscriminant]:
    """Fit discriminant analysis: linear (LDA) with a `pooled` covariance, or quadratic (QDA) with one per class."""
    models = []
    for fit, (counts, sums) in zip(
        fits, _compute_class_sums(data, fits, _sums_and_cross_products)
    ):
        n_features = data.training_sets[fit.split].width
        class_sizes = counts[:, None, None]
        means = sums[:, :n_features] / counts[:, None]
        scatter_matrices = (
            sums[:, n_features:].reshape(2, n_features, n_features)
            - class_sizes * means[:, :, None] * means[:, None, :]
        )
        if pooled:
            covariances = np.stack(
                [scatter_matrices.sum(axis=0) / max(counts.sum() - 2, 1)] * 2
            )
        else:
            covariances = scatter_matrices / np.maximum(class_sizes - 1, 1)
        cholesky_factors = np.linalg.cholesky(
            covariances + COVARIANCE_RIDGE * np.eye(n_features)
        )
        half_log_dets = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        offset = _prior_log_odds(counts) + float(half_log_dets[0] - half_log_dets[1])
        models.append(
            GaussianDiscriminant(offset, means, np.linalg.inv(cholesky_factors))
        )
    return models


def _compute_class_sums(
    data: FoldedExamples, fits: Sequence[FitSpec], summarize: SummaryFunction
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the class counts and the sums from `summarize` (one row per class) for each fit."""
    totals = data.totals(
        {
            fit.split: (fit.split, partial(_summarize_by_class, summarize))
            for fit in fits
        }
    )
    class_stats = (totals[fit.split].reshape(2, -1) for fit in fits)
    return [(stats[:, 0], stats[:, 1:]) for stats in class_stats]


def _summarize_by_class(
    summarize: SummaryFunction, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    rows_by_class = (features[labels == label] for label in (0, 1))
    return np.array(
        [np.append(float(len(rows)), summarize(rows)) for rows in rows_by_class]
    )


def _sums_and_squared_sums(rows: np.ndarray) -> np.ndarray:
    return np.append(rows.sum(axis=0), (rows**2).sum(axis=0))


def _count_positive_values(rows: np.ndarray) -> np.ndarray:
    return (rows > 0).sum(axis=0)


def _sums_and_cross_products(rows: np.ndarray) -> np.ndarray:
    return np.append(rows.sum(axis=0), rows.T @ rows)


def _prior_log_odds(counts: np.ndarray) -> float:
    return math.log(counts[1] / counts[0])
