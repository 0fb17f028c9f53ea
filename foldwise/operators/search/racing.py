"""Fold-by-fold cross-validation with early stopping of underperforming configurations."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from statistics import fmean, median
from typing import NamedTuple

from foldwise.functions import metrics
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
)

# Takes the number of completed folds and the running mean losses, and returns the configurations to keep.
StoppingRule = Callable[[int, Mapping[Config, float]], Sequence[Config]]


class RaceStep(NamedTuple):
    """The result of one configuration on one fold (1-based) under one stopping rule."""

    rule: str
    name: str
    fold: int
    loss: float
    running_loss: float
    survives: bool


def sort_by_loss(losses: Mapping[Config, float]) -> list[Config]:
    return sorted(losses, key=lambda config: (losses[config], config.name))


def successive_halving(
    completed_folds: int, losses: Mapping[Config, float]
) -> list[Config]:
    """Keep the best half of the configurations, rounded up, when `completed_folds` is a power of two."""
    ranked = sort_by_loss(losses)
    return (
        ranked[: math.ceil(len(ranked) / 2)]
        if completed_folds.bit_count() == 1
        else ranked
    )


def median_stopping_rule(
    _completed_folds: int, losses: Mapping[Config, float]
) -> list[Config]:
    """Keep the configurations whose loss is at or below the median."""
    return [
        config for config, loss in losses.items() if loss <= median(losses.values())
    ]


def race_configs(
    validator: CachingCrossValidator,
    configs: Sequence[Config],
    rules: Mapping[str, StoppingRule],
    is_pruning_done: Callable[[Sequence[Config]], bool] | None = None,
) -> list[RaceStep]:
    """Race configurations by class-balanced log loss over one table's folds, under multiple stopping rules.

    Fits are shared across rules, and a configuration is skipped once every rule has pruned it. When
    `is_pruning_done` reports that no more configurations will be pruned, the remaining folds are fitted concurrently.
    """
    splits = validator.data.validation_splits()
    active_by_rule = {rule: list(configs) for rule in rules}
    losses, steps = defaultdict(list), []
    for fold, split in enumerate(splits, start=1):
        to_fit = [
            config
            for config in configs
            if any(config in active for active in active_by_rule.values())
        ]
        if is_pruning_done and is_pruning_done(to_fit):
            validator.run(build_fit_specs(splits, to_fit))
        for fit, loss in validator.fold_scores(
            build_fit_specs([split], to_fit), metrics.log_loss(balanced=True)
        ).items():
            losses[fit.config].append(loss)
        for rule, apply_rule in rules.items():
            means = {
                config: fmean(losses[config])
                for config in active_by_rule[rule]
                if len(losses[config]) == fold
            }
            active_by_rule[rule] = (
                apply_rule(fold, means) if fold < len(splits) else list(means)
            )
            steps += [
                RaceStep(
                    rule,
                    config.name,
                    fold,
                    losses[config][-1],
                    mean,
                    config in active_by_rule[rule],
                )
                for config, mean in means.items()
            ]
    return steps
