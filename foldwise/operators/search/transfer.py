"""Select a shared default configuration by evaluating each task's best configuration across all tasks."""

import json

from pyspark.sql import DataFrame

from foldwise.operators.learning.configs import Config, FitSpec
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
    mean_scores,
)
from foldwise.operators.search.portfolio import best_first
from foldwise.operators.search.spaces import Space, latin_draws
from foldwise.runtime import create_small_df

_SCHEMA = "source string, target string, params string, auc double, mean_auc double, is_default boolean"


def evaluate_config_transfer(
    data: FoldedExamples, family: str, space: Space, n_trials: int
) -> DataFrame:
    """Tune a model family independently on each task's folds, then score the best configurations on every holdout.

    Returns one row per `source` and `target` task, with the source's best `params` as JSON. `is_default` marks
    the source with the highest `mean_auc`, with ties broken by name in ascending order.
    """
    validator = CachingCrossValidator(data)
    candidates = {}
    for task_index, task in enumerate(data.examples.sizes):
        samples = latin_draws(space, n_trials, data.seed + task_index)
        candidates[task] = [
            Config(f"{task} {trial_no}", family, params)
            for trial_no, params in enumerate(samples)
        ]
    tuning_specs = [
        FitSpec(split, config)
        for split in data.validation_splits()
        for config in candidates[split.task]
    ]
    ranking = best_first(mean_scores(validator.fold_scores(tuning_specs)))
    best_configs = {
        task: ranked[0]
        for task, configs in candidates.items()
        if (ranked := [c for c in ranking if c in configs])
    }

    holdout_auc = validator.fold_scores(
        build_fit_specs(data.final_splits(), list(best_configs.values()))
    )
    mean_auc = mean_scores(holdout_auc)
    default_config = max(best_configs.values(), key=mean_auc.get, default=None)
    source_tasks = {config: task for task, config in best_configs.items()}
    rows = [
        (
            source_tasks[config],
            split.task,
            json.dumps(config.params),
            auc,
            mean_auc[config],
            config == default_config,
        )
        for (split, config), auc in holdout_auc.items()
    ]
    return create_small_df(data.spark, rows, _SCHEMA)
