"""Batched logistic and ridge regression across datasets, folds and penalties.

Spark aggregates each model's gradient and Hessian over its training rows, and only those small matrices are
collected to the driver. Newton's method then converges to the exact minimum in under ten passes, regardless
of the number of models.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column

from foldwise.functions.numeric import dot
from foldwise.operators.learning.configs import FitSpec
from foldwise.operators.learning.folds import FoldedExamples, Statistic
from foldwise.operators.learning.models import ArrayModel
from foldwise.operators.learning.preparation import TrainingSetSummary

MAX_NEWTON_PASSES = 60
# The solver has converged when its next step would reduce the per-row loss by less than this.
LOSS_TOLERANCE = 1e-11
# An L2 penalty of at least this multiple of the tolerance gives a unique minimum, reached from any starting point.
DECISIVE_PENALTY = 1_000
# Keeps least squares solvable on collinear features under a pure L1 penalty.
MIN_L2_RATIO = 1e-6


@dataclass(frozen=True)
class LinearModel(ArrayModel):
    intercept: float
    weights: np.ndarray
    margin_is_score: bool = False

    def margins(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives identical results for identical rows at any position in a batch.
        return np.einsum("ij,j->i", features, self.weights) + self.intercept

    def margin_column(self) -> Column:
        return dot("features", self.weights) + self.intercept


def train_baseline(data: FoldedExamples, fits: Sequence[FitSpec]) -> list[LinearModel]:
    """Fit baseline models that predict the mean training label."""
    summaries = (data.training_sets[fit.split] for fit in fits)
    return [
        LinearModel(summary.label_sum / summary.n_rows, np.zeros(summary.width), True)
        for summary in summaries
    ]


def train_ridge(
    data: FoldedExamples, fits: Sequence[FitSpec], classify: bool = False
) -> list[LinearModel]:
    """Minimise the squared error plus an L2 penalty of strength `alpha`. With `classify`, encode labels as -1 and 1.

    If set, `l1_ratio` is the fraction of the penalty applied as L1 instead (elastic net).
    """
    statistic = partial(_normal_equations, classify)
    sums = data.totals({fit.split: (fit.split, statistic) for fit in fits})
    models = []
    for split, config in fits:
        n_features = data.training_sets[split].width
        augmented_matrix = sums[split].reshape(n_features + 1, n_features + 2)
        params = config.effective()
        penalty = _build_penalty_vector(params["alpha"], n_features)
        l1_ratio = params.get("l1_ratio") or 0.0
        hessian = augmented_matrix[:, :-1] + np.diag(
            penalty * max(1 - l1_ratio, MIN_L2_RATIO)
        )
        solution = _minimise_with_l1(
            hessian,
            augmented_matrix[:, -1],
            penalty * l1_ratio,
            np.zeros(n_features + 1),
        )
        models.append(LinearModel(float(solution[0]), solution[1:], not classify))
    return models


def train_logistic(
    data: FoldedExamples, fits: Sequence[FitSpec]
) -> list[LinearModel | ArithmeticError]:
    """Minimise `C` times the summed log loss plus an elastic-net penalty mixed by `l1_ratio`.

    A fit that does not converge returns an error in place of its model. A configuration already solved on another
    split is warm-started from that solution, which saves about half the passes and reaches the same minimum.
    """
    solvers = {
        fit: _ProximalNewtonSolver(
            data.training_sets[fit.split],
            fit.config.params,
            data.solutions.get(_get_problem_key(data, fit)),
        )
        for fit in fits
    }
    for _ in range(MAX_NEWTON_PASSES):
        pending = {
            fit: (fit.split, solver.statistic())
            for fit, solver in solvers.items()
            if not solver.done
        }
        if not pending:
            break
        for fit, sums in data.totals(pending).items():
            solvers[fit].advance(sums)
    data.solutions.update(
        {
            _get_problem_key(data, fit): solver.best
            for fit, solver in solvers.items()
            if solver.done
        }
    )
    convergence_error = ArithmeticError(f"no convergence in {MAX_NEWTON_PASSES} passes")
    return [
        (
            LinearModel(float(solver.best[0]), solver.best[1:])
            if solver.done
            else convergence_error
        )
        for solver in solvers.values()
    ]


def _get_problem_key(data: FoldedExamples, fit: FitSpec) -> Hashable:
    return fit.split.task, fit.config, tuple(data.preparation(fit.split).positions)


class _ProximalNewtonSolver:
    """Proximal Newton solver for one model (Lee, Sun and Saunders, 2014). Coefficient 0 is the intercept."""

    def __init__(
        self, summary: TrainingSetSummary, params: dict, start: np.ndarray | None = None
    ):
        reg_strength = 1 / params.get("C", 1.0)
        l1_ratio = params.get("l1_ratio") or 0.0
        self._l1 = _build_penalty_vector(reg_strength * l1_ratio, summary.width)
        self._l2 = _build_penalty_vector(reg_strength * (1 - l1_ratio), summary.width)
        self._class_weights = summary.class_weights(params.get("class_weight"))
        self._tolerance = LOSS_TOLERANCE * summary.n_rows
        if start is None or self._l2.max() < DECISIVE_PENALTY * self._tolerance:
            start = np.zeros(summary.width + 1)
        self._candidate = self.best = start
        self._best_objective = np.inf
        self.done = False

    def statistic(self) -> Statistic:
        return partial(_loss_and_derivatives, self._candidate, self._class_weights)

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the candidate's `sums`, or halve the last step if the objective increased."""
        coefficients = self._candidate
        n_coefficients = len(self._candidate)
        objective = (
            sums[0] + self._l1 @ np.abs(coefficients) + self._l2 @ coefficients**2 / 2
        )
        if objective > self._best_objective + self._tolerance:
            self._candidate = (coefficients + self.best) / 2
            return
        gradient = sums[1 : n_coefficients + 1] + self._l2 * coefficients
        # The tolerance also keeps the Hessian invertible when features are constant or collinear.
        hessian = sums[n_coefficients + 1 :].reshape(
            n_coefficients, n_coefficients
        ) + np.diag(self._l2 + self._tolerance)
        self._candidate = _minimise_with_l1(
            hessian, hessian @ coefficients - gradient, self._l1, coefficients
        )
        step = self._candidate - coefficients
        self.done = step @ hessian @ step <= self._tolerance
        self.best, self._best_objective = (
            self._candidate if self.done else coefficients
        ), objective


def _minimise_with_l1(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise `w'Hw / 2 - linear_term'w + l1'|w|`, where `H` is the Hessian, using an active-set method."""
    coefficients, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(start)):
        is_active = (signs != 0) | (l1 == 0)
        candidate = np.zeros_like(coefficients)
        candidate[is_active] = np.linalg.solve(
            hessian[np.ix_(is_active, is_active)], (linear_term - l1 * signs)[is_active]
        )
        sign_flips = np.flatnonzero((l1 > 0) & (candidate * signs < 0))
        if sign_flips.size:
            step_sizes = (
                coefficients[sign_flips] / (coefficients - candidate)[sign_flips]
            )
            coefficients += step_sizes.min() * (candidate - coefficients)
            coefficients[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        coefficients = candidate
        negative_gradient = linear_term - hessian @ candidate
        kkt_violations = np.where(
            is_active, 0, np.abs(negative_gradient) - l1 * (1 + 1e-9)
        )
        if kkt_violations.max() <= 0:
            break
        signs[kkt_violations.argmax()] = np.sign(
            negative_gradient[kkt_violations.argmax()]
        )
    return coefficients


def _build_penalty_vector(penalty: float, n_features: int) -> np.ndarray:
    return np.array([0.0] + [penalty] * n_features)


def _add_intercept_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _normal_equations(
    signed: bool, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    design_matrix = _add_intercept_column(features)
    return design_matrix.T @ np.column_stack(
        [design_matrix, 2 * labels - 1 if signed else labels]
    )


def _loss_and_derivatives(
    coefficients: np.ndarray,
    class_weights: tuple[float, float],
    features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    design_matrix = _add_intercept_column(features)
    margins = design_matrix @ coefficients
    sample_weights = np.where(labels == 1, class_weights[1], class_weights[0])
    exp_term = np.exp(-np.abs(margins))
    probabilities = np.where(margins >= 0, 1.0, exp_term) / (1 + exp_term)
    loss = sample_weights @ (
        np.maximum(margins, 0) + np.log1p(exp_term) - labels * margins
    )
    gradient = (sample_weights * (probabilities - labels)) @ design_matrix
    design_matrix *= (np.sqrt(sample_weights * exp_term) / (1 + exp_term))[:, None]
    return np.concatenate([[loss], gradient, (design_matrix.T @ design_matrix).ravel()])
