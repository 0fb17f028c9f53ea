"""AdaBoost with decision stumps (Freund and Schapire, 1997).

Sample weights are determined by the stumps fitted so far, so they are recomputed in each pass instead of stored.
This avoids rewriting the data between passes and keeps the query plan from growing.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql.functions import posexplode

from foldwise.operators.learning.configs import FitSpec
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.models import ArrayModel
from foldwise.operators.relational.quantiles import equally_spaced_levels, quantiles

N_BINS = 32
# Weighted errors within this tolerance of 0 or 0.5 are treated as equal to that value.
ERROR_PRECISION = 1e-12


@dataclass(frozen=True)
class StumpEnsemble(ArrayModel):
    """Decision stumps merged into a lookup table of the normalized weighted vote for class 1 per feature and bin."""

    cuts: np.ndarray
    support: np.ndarray
    n_stumps: int
    margin_is_score = True

    def margins(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.support.take(_cells(self.cuts, features)).sum(axis=1), 0, 1)


def fit_adaboost(data: FoldedExamples, fit: FitSpec) -> StumpEnsemble:
    """Fit up to `n_estimators` stumps, stopping early if one has zero error or none is better than chance."""
    cuts = _compute_candidate_thresholds(data, fit)
    support = np.zeros((len(cuts), N_BINS))
    stump_weights: list[float] = []
    log_total_weight = math.log(data.training_sets[fit.split].n_rows)
    for _ in range(int(fit.config.params.get("n_estimators", 50))):
        statistic = partial(
            _weights_by_class_and_bin,
            cuts,
            support,
            sum(stump_weights),
            log_total_weight,
        )
        bin_weights = data.totals({fit: (fit.split, statistic)})[fit].reshape(
            2, *support.shape
        )
        feature, votes, error = _find_best_stump(bin_weights)
        if stump_weights and error >= 0.5 - ERROR_PRECISION:
            break
        clipped_error = min(max(error, ERROR_PRECISION), 0.5 - ERROR_PRECISION)
        stump_weights.append(math.log((1 - clipped_error) / clipped_error))
        support[feature] += stump_weights[-1] * votes
        if clipped_error != error:
            break
        log_total_weight += math.log(2 * (1 - error))
    return StumpEnsemble(cuts, support / sum(stump_weights), len(stump_weights))


def _compute_candidate_thresholds(data: FoldedExamples, fit: FitSpec) -> np.ndarray:
    exploded_df = data.training_rows(fit.split).select(posexplode("features"))
    return np.array(
        [
            cuts
            for _, cuts in sorted(
                quantiles(
                    exploded_df, ["pos"], "col", equally_spaced_levels(N_BINS)
                ).collect()
            )
        ]
    )


def _cells(cuts: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each value's index in the flattened (feature, bin) table."""
    bins = [np.searchsorted(edges, values) for edges, values in zip(cuts, features.T)]
    return np.column_stack(bins) + np.arange(len(cuts)) * N_BINS


def _weights_by_class_and_bin(
    cuts: np.ndarray,
    support: np.ndarray,
    total_say: float,
    log_total_weight: float,
    features: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    bin_idx = _cells(cuts, features)
    positive_vote_weight = support.take(bin_idx).sum(axis=1)
    incorrect_vote_weight = np.where(
        labels == 1, total_say - positive_vote_weight, positive_vote_weight
    )
    sample_weights = np.repeat(
        np.exp(incorrect_vote_weight - log_total_weight), len(cuts)
    )
    class_bin_idx = bin_idx + support.size * labels.astype(int)[:, None]
    return np.bincount(
        class_bin_idx.ravel(), sample_weights, minlength=2 * support.size
    ).astype(float)


def _find_best_stump(bin_weights: np.ndarray) -> tuple[int, np.ndarray, float]:
    """Return the feature index, per-bin votes and error of the split with the lowest weighted error."""
    left = bin_weights.cumsum(axis=2)
    right = left[:, :, -1:] - left
    errors = (left.min(axis=0) + right.min(axis=0)) / bin_weights[:, 0].sum()
    feature, split_bin = np.unravel_index(
        np.argmax(errors <= errors.min() + ERROR_PRECISION), errors.shape
    )
    votes = np.where(
        np.arange(N_BINS) <= split_bin,
        left[:, feature, split_bin].argmax(),
        right[:, feature, split_bin].argmax(),
    )
    return int(feature), votes, float(errors[feature, split_bin])
