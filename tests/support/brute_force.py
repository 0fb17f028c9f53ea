"""Reference implementations on NumPy arrays, independent of the library code."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def balanced_accuracy(labels, scores) -> float:
    labels = np.asarray(labels)
    return np.mean(
        [
            np.mean((np.asarray(scores)[labels == label] >= 0.5) == label)
            for label in np.unique(labels)
        ]
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def compute_mode(matrix: np.ndarray, axis: int = 0) -> np.ndarray:
    return pd.DataFrame(matrix).mode(axis=axis).iloc[0].to_numpy()


def standardize(
    train: np.ndarray, other: np.ndarray, fill=np.nanmedian
) -> tuple[np.ndarray, np.ndarray]:
    """Impute and scale both matrices using statistics from `train`. Columns with no training values are imputed with 0."""
    fill_values = fill(np.where(np.isnan(train).all(axis=0), 0, train), axis=0)
    train, other = (
        np.where(np.isnan(matrix), fill_values, matrix) for matrix in (train, other)
    )
    scale = np.where(train.std(axis=0) < 1e-12, 1, train.std(axis=0))
    return (train - train.mean(axis=0)) / scale, (other - train.mean(axis=0)) / scale


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def logistic(features, labels, c=1.0, l1_ratio=0.0, balanced=False) -> np.ndarray:
    """Return the intercept and coefficients fitted by iteratively reweighted least squares with coordinate descent."""
    design = add_intercept(features)
    labels = np.asarray(labels, dtype=float)
    weights = (
        np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        if balanced
        else 1.0
    )
    penalty_mask = np.arange(design.shape[1]) > 0
    l1 = penalty_mask * l1_ratio / c
    l2 = penalty_mask * (1 - l1_ratio) / c
    beta = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = sigmoid(design @ beta)
        previous_beta = beta.copy()
        gram = design.T @ (
            design * (weights * probabilities * (1 - probabilities))[:, None]
        )
        rhs = gram @ beta + design.T @ (weights * (labels - probabilities))
        if l1_ratio == 0:
            beta = np.linalg.solve(gram + np.diag(l2), rhs)
        for index in np.tile(np.flatnonzero(np.diag(gram) > 0), 100 if l1_ratio else 0):
            partial_residual = (
                rhs[index] - gram[index] @ beta + gram[index, index] * beta[index]
            )
            beta[index] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1[index], 0)
                / (gram[index, index] + l2[index])
            )
        beta = (beta + previous_beta) / 2
        if np.abs(beta - previous_beta).max() < 1e-11:
            break
    return beta


def logistic_scores(train, labels, other, **settings) -> np.ndarray:
    return sigmoid(add_intercept(other) @ logistic(train, labels, **settings))


def ridge_values(train, targets, other, alpha=1.0) -> np.ndarray:
    """Fit ridge regression on `train` and return predictions for `other`. Features must be centred."""
    weights = np.linalg.solve(
        train.T @ train + alpha * np.eye(train.shape[1]),
        train.T @ (targets - targets.mean()),
    )
    return other @ weights + targets.mean()


def predict_out_of_fold(
    features, targets, folds, predict, fill=np.nanmedian
) -> np.ndarray:
    """Return out-of-fold predictions from `predict(train, targets, held_out)`, fitting preprocessing on `train` only."""
    predictions = np.zeros(len(targets))
    for fold in np.unique(folds):
        train, held_out = standardize(
            features[folds != fold], features[folds == fold], fill
        )
        predictions[folds == fold] = predict(train, targets[folds != fold], held_out)
    return predictions


def logistic_cv_auc(features, labels, fill=np.nanmedian) -> float:
    folds = np.random.default_rng(0).permutation(len(labels)) % 3
    return auc(
        labels, predict_out_of_fold(features, labels, folds, logistic_scores, fill)
    )


def gaussian_log_odds(train, labels, other) -> np.ndarray:
    def joint_log_likelihood(class_samples):
        variance = class_samples.var(axis=0) + 1e-9
        squared_z_scores = (other - class_samples.mean(axis=0)) ** 2 / variance
        return (
            np.log(len(class_samples))
            - (np.log(variance) + squared_z_scores).sum(axis=1) / 2
        )

    return joint_log_likelihood(train[labels == 1]) - joint_log_likelihood(
        train[labels == 0]
    )


def distances(queries, points, p=2) -> np.ndarray:
    return np.array(
        [(np.abs(points - query) ** p).sum(axis=1) ** (1 / p) for query in queries]
    )


def best_k_means_error(points, k: int, n_runs: int = 10) -> float:
    rng, errors = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(40):
            assignments = distances(centroids, points).argmin(axis=0)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        errors.append((distances(centroids, points).min(axis=0) ** 2).sum())
    return min(errors)
