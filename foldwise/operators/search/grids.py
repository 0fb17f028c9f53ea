"""Grid search over model hyperparameters and imputation strategies."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark.sql import Column

from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import SINGLE_TASK, Examples
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
    group_scores_by_config,
)
from foldwise.operators.search.spaces import Settings
from foldwise.runtime import map_concurrently


@dataclass(frozen=True)
class GridPoint:
    """A configuration, its preprocessed data, and its loss statistics (None if any fold's loss is missing)."""

    config: Config
    data: FoldedExamples
    mean_loss: float | None = None
    loss_deviation: float | None = None


def evaluate_grid(
    examples: Examples,
    fold: Column,
    n_folds: int,
    family: str,
    param_grid: Sequence[Settings],
    loss: Column,
) -> list[GridPoint]:
    """Cross-validate every grid point on a single table's examples and return the results in input order.

    The `fill` parameter selects the imputation strategy. Points with the same strategy share passes over the data.
    """
    configs = [
        Config(f"point {index}", family, {"fill": "median"} | params)
        for index, params in enumerate(param_grid)
    ]

    def evaluate_strategy(strategy: str) -> list[GridPoint]:
        data = FoldedExamples(examples, fold, strategy)
        strategy_configs = [
            config for config in configs if config.params["fill"] == strategy
        ]
        losses = group_scores_by_config(
            CachingCrossValidator(data).fold_scores(
                build_fit_specs(data.validation_splits(), strategy_configs), loss
            )
        )
        return [
            _summarize_grid_point(
                config, data, losses.get(SINGLE_TASK, {}).get(config, []), n_folds
            )
            for config in strategy_configs
        ]

    results = map_concurrently(
        examples.spark, evaluate_strategy, {config.params["fill"] for config in configs}
    )
    by_config = {point.config: point for group in results for point in group}
    return [by_config[config] for config in configs]


def select_best_point(points: Sequence[GridPoint]) -> GridPoint:
    """Return the first point with the lowest mean loss, or the first point if none has a loss."""
    scored_points = (point for point in points if point.mean_loss is not None)
    return min(scored_points, key=lambda point: point.mean_loss, default=points[0])


def _summarize_grid_point(
    config: Config, data: FoldedExamples, losses: Sequence[float], n_folds: int
) -> GridPoint:
    if len(losses) < n_folds:
        return GridPoint(config, data)
    return GridPoint(config, data, fmean(losses), pstdev(losses))
