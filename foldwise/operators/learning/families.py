"""Model family registry and concurrent fitting of multiple configurations."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator

from foldwise.operators.learning import generative, linear, mllib
from foldwise.operators.learning.adaboost import fit_adaboost
from foldwise.operators.learning.configs import CUSTOM_FAMILY, FitSpec
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.models import Model
from foldwise.operators.learning.neighbours import fit_neighbours
from foldwise.runtime import map_concurrently, get_job_concurrency

MAX_NEWTON_WIDTH = 256


def fit_own_learner(data: FoldedExamples, fit: FitSpec) -> Model:
    """Fit a custom learner: an MLlib estimator, or any object whose `fit` takes preprocessed rows and returns a `Model`."""
    learner = fit.config.learner
    train_df = data.cached_training_rows(fit.split)
    return (
        mllib.fit_estimator(learner, train_df)
        if isinstance(learner, Estimator)
        else learner.fit(train_df)
    )


# Families whose models are fitted together in shared passes over the data.
SHARED_PASS_FAMILIES: dict[str, Callable[[FoldedExamples, Sequence[FitSpec]], list]] = {
    "baseline": linear.train_baseline,
    "logistic": linear.train_logistic,
    "ridge": linear.train_ridge,
    "ridge_classifier": partial(linear.train_ridge, classify=True),
    "naive_bayes": generative.train_gaussian_bayes,
    "bernoulli_bayes": generative.train_bernoulli_bayes,
    "discriminant": generative.train_discriminant,
    "quadratic_discriminant": partial(generative.train_discriminant, pooled=False),
}
# Families that run separate Spark jobs for each fit, ordered roughly from slowest to fastest.
SEPARATE_FAMILIES: dict[str, Callable[[FoldedExamples, FitSpec], Model]] = {
    "adaboost": fit_adaboost,
    "boosting": mllib.fit_boosting,
    "boosting_regressor": partial(mllib.fit_boosting, regression=True),
    "svm": mllib.fit_svm,
    "network": mllib.fit_network,
    "knn": fit_neighbours,
    "bagging": mllib.fit_forest,
    "extra_trees": mllib.fit_forest,
    "forest": mllib.fit_forest,
    "forest_regressor": mllib.fit_forest,
    "tree": mllib.fit_tree,
    "tree_regressor": mllib.fit_tree,
}
FAMILIES = (*SHARED_PASS_FAMILIES, *SEPARATE_FAMILIES)
REGRESSION_FAMILIES = (
    "baseline",
    "ridge",
    "boosting_regressor",
    "forest_regressor",
    "tree_regressor",
)


@dataclass(frozen=True)
class Outcome:
    """A fitted model or an error message. Elapsed time is divided equally among fits that shared passes."""

    model: Model | None = None
    seconds: float = 0.0
    error: str | None = None

    @classmethod
    def of(cls, result: Model | Exception, seconds: float) -> "Outcome":
        if isinstance(result, Exception):
            return cls(error=f"{type(result).__name__}: {result}")
        return cls(result, seconds)

    def or_fail(self, name: str) -> Model:
        if self.model is None:
            raise ValueError(f"Cannot fit {name}: {self.error}.")
        return self.model


def try_fit_all(
    data: FoldedExamples, fits: Iterable[FitSpec]
) -> dict[FitSpec, Outcome]:
    """Run all fits and return their outcomes. Invalid hyperparameters or unusable data fail only the affected fits."""
    outcomes, batches = {}, defaultdict(list)
    for fit in dict.fromkeys(fits):
        if validation_error := _get_validation_error(data, fit):
            outcomes[fit] = Outcome(error=validation_error)
        else:
            batches[
                fit.config.family if _supports_shared_pass(data, fit) else fit
            ].append(fit)
    if "logistic" in batches:
        data.expect_many_passes()
    pending_by_split = defaultdict(set)
    for fit in chain(*batches.values()):
        pending_by_split[fit.split].add(fit)

    def run_batch(batch: Sequence[FitSpec]) -> dict[FitSpec, Outcome]:
        batch_outcomes = _fit_batch(data.view_for(batch[0].config), batch)
        for fit in batch:
            pending_by_split[fit.split].discard(fit)
            if not pending_by_split[fit.split]:
                data.release(fit.split)
        return batch_outcomes

    concurrency = get_job_concurrency(
        data.spark,
        max(
            (data.training_sets[split].n_rows for split in pending_by_split), default=0
        ),
    )
    # Schedule splits in waves to limit how many are cached at a time. Each wave starts with its slowest fits.
    wave_by_split = {
        split: index // concurrency for index, split in enumerate(pending_by_split)
    }
    family_order = (CUSTOM_FAMILY, *FAMILIES)
    queue = sorted(
        batches.values(),
        key=lambda batch: (
            wave_by_split[batch[0].split],
            family_order.index(batch[0].config.family),
        ),
    )
    for batch_outcomes in map_concurrently(data.spark, run_batch, queue, concurrency):
        outcomes |= batch_outcomes
    return outcomes


def fit_all_or_raise(data: FoldedExamples, fits: Sequence[FitSpec]) -> list[Model]:
    """Return the fitted models in the order of `fits`. Raise `ValueError` if any fit fails."""
    outcomes = try_fit_all(data, fits)
    return [outcomes[fit].or_fail(fit.config.name) for fit in fits]


def _get_validation_error(data: FoldedExamples, fit: FitSpec) -> str | None:
    training_set = data.view_for(fit.config).training_sets.get(fit.split)
    family = fit.config.family
    if family not in FAMILIES and (
        family != CUSTOM_FAMILY or fit.config.learner is None
    ):
        return f"unknown family {family!r}"
    if training_set is None or training_set.n_rows == 0:
        return "no training rows"
    if family not in REGRESSION_FAMILIES and not training_set.has_both_classes:
        return "the training rows lack a class"
    if training_set.width == 0 and family in SEPARATE_FAMILIES:
        return "no features"
    return fit.config.impossible_setting()


def _supports_shared_pass(data: FoldedExamples, fit: FitSpec) -> bool:
    if fit.config.family == "logistic":
        return data.training_sets[fit.split].width <= MAX_NEWTON_WIDTH
    return fit.config.family in SHARED_PASS_FAMILIES


def _fit_batch(
    data: FoldedExamples, batch: Sequence[FitSpec]
) -> dict[FitSpec, Outcome]:
    start_time = time.perf_counter()
    family = batch[0].config.family
    try:
        if _supports_shared_pass(data, batch[0]):
            models = SHARED_PASS_FAMILIES[family](data, batch)
        else:
            fit_fn = (
                SEPARATE_FAMILIES
                | {"logistic": mllib.fit_wide_logistic, CUSTOM_FAMILY: fit_own_learner}
            )[family]
            models = [fit_fn(data, fit) for fit in batch]
    except (ValueError, ArithmeticError, IllegalArgumentException) as error:
        if len(batch) > 1:
            return _fit_batch(data, batch[: len(batch) // 2]) | _fit_batch(
                data, batch[len(batch) // 2 :]
            )
        models = [error]
    seconds_per_fit = (time.perf_counter() - start_time) / len(batch)
    return {
        fit: Outcome.of(result, seconds_per_fit)
        for fit, result in zip(batch, models, strict=True)
    }
