"""Two model selection strategies that build a fitted ensemble from a raw table and a portfolio."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from statistics import median
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from foldwise.functions import metrics
from foldwise.functions.numeric import MAD_TO_STDDEV
from foldwise.operators.evaluation.blending import common_cases, greedy_ensemble
from foldwise.operators.evaluation.reports import best_thresholds
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import SINGLE_TASK, Examples, fit_layout
from foldwise.operators.learning.fitting import refit
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
    mean_scores,
    group_scores_by_config,
)
from foldwise.operators.search.portfolio import (
    Portfolio,
    best_first,
    first_of_each_group,
)
from foldwise.operators.search.predictor import Ensemble, Predictor
from foldwise.operators.search.racing import sort_by_loss, race_configs
from foldwise.operators.tables.cleaning import SchemaAlignment
from foldwise.operators.tables.labels import fit_label_mapping
from foldwise.operators.tables.sampling import DEFAULT_SEED, fold_from_position
from foldwise.operators.tables.stages import Chain
from foldwise.runtime import together
from foldwise.sources.portfolio_files import MAX_PORTFOLIO_ENTRIES


class PortfolioSelector(Predictor, ABC):
    """Base class for portfolio selectors. After `fit`, `leaderboard` has one row per portfolio entry."""

    def __init__(self, portfolio: Portfolio, seed: int = DEFAULT_SEED):
        if len(portfolio.entries) > MAX_PORTFOLIO_ENTRIES:
            raise ValueError(
                f"A portfolio may have at most {MAX_PORTFOLIO_ENTRIES} entries."
            )
        super().__init__()
        self.portfolio = portfolio
        self.seed = seed
        self.leaderboard: DataFrame | None = None

    def fit(
        self,
        df: DataFrame,
        target: str,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        stages: Chain = Chain(()),
    ) -> Self:
        """Select ensemble members and refit them on all rows. Requires a unique `row_id` and a binary target.

        The features may be outputs of fitted `stages`, such as a feature recipe, which then become part of
        the ensemble.
        """
        labels = fit_label_mapping(df, target).require_binary()
        train_df = stages.transform(df).filter(labels.is_known())
        layout = fit_layout(train_df, numeric, categorical)
        validator, members = self._choose(
            Examples.of_table(train_df, layout, self.seed, label=labels.encoded())
        )
        if not members:
            raise ValueError(
                "No entry of the portfolio could be validated on this table."
            )
        models, threshold = together(
            df.sparkSession,
            lambda: refit(validator.data, layout, members),
            lambda: self._threshold(validator, members),
        )
        self._ensemble = Ensemble(
            SchemaAlignment.of(df, df.columns), models, labels, threshold, stages=stages
        )
        return self

    @abstractmethod
    def _choose(self, examples: Examples) -> tuple[CachingCrossValidator, list[Config]]:
        """Set the leaderboard and return the validator, with its cached predictions, and the selected members."""

    def _threshold(
        self, validator: CachingCrossValidator, members: Sequence[Config]
    ) -> float:
        return metrics.DEFAULT_THRESHOLD

    def _validator(
        self, examples: Examples, n_folds: int, holdout_percent: int = 0
    ) -> CachingCrossValidator:
        fold = fold_from_position(n_folds, holdout_percent)
        return CachingCrossValidator(
            FoldedExamples(examples, fold, "median", seed=self.seed)
        )


class ScreeningSelector(PortfolioSelector):
    """Screens all entries on a holdout set, cross-validates the best by AUC, and averages the top models.

    The decision threshold is tuned for balanced accuracy on the members' out-of-fold predictions.
    """

    holdout_percent = 20
    n_validated = 15
    n_members = 5
    max_per_family = 2
    large_table_rows = 10_000

    def _choose(self, examples: Examples) -> tuple[CachingCrossValidator, list[Config]]:
        n_folds = 3 if examples.sizes[SINGLE_TASK] >= self.large_table_rows else 5
        screener, validator = together(
            examples.spark,
            lambda: self._validator(examples, 1, self.holdout_percent),
            lambda: self._validator(examples, n_folds),
        )
        # If the whole portfolio fits in the shortlist, cross-validation can run concurrently with screening.
        configs = self.portfolio.runnable
        preselected = configs if len(configs) <= self.n_validated else []
        holdout_auc, _ = together(
            examples.spark,
            lambda: mean_scores(
                screener.fold_scores(
                    build_fit_specs(screener.data.final_splits(), configs)
                )
            ),
            lambda: validator.run(
                build_fit_specs(validator.data.validation_splits(), preselected)
            ),
        )
        shortlist = best_first(holdout_auc)[: self.n_validated]
        cv_auc = mean_scores(
            validator.fold_scores(
                build_fit_specs(validator.data.validation_splits(), shortlist)
            )
        )
        candidates = first_of_each_group(
            best_first(cv_auc),
            lambda config: config.family,
            lambda _: self.max_per_family,
        )
        members = candidates[: self.n_members]
        columns = {
            "holdout_auc double": holdout_auc,
            "mean_auc double": cv_auc,
            "is_member boolean": {
                config: config in members for config in self.portfolio.runnable
            },
        }
        self.leaderboard = self.portfolio.tabulate(
            examples.spark, columns, validator.errors() | screener.errors()
        )
        return validator, members

    def _threshold(
        self, validator: CachingCrossValidator, members: Sequence[Config]
    ) -> float:
        averaged_df = (
            validator.cross_validate(members)
            .groupBy("task", "row_id", "label")
            .agg(avg("score").alias("score"))
        )
        return (
            best_thresholds(averaged_df, ["task"])
            .filter(col("grid") == "quantile")
            .collect()[0]
            .threshold
        )


class StagedSelector(PortfolioSelector):
    """Selects ensemble members in three stages, with separate quotas for boosting and non-boosting families.

    Stage 1 races all entries by class-balanced log loss. Stage 2 ranks the remaining entries by median per-fold
    weighted F1 minus its scaled MAD. Stage 3 orders the finalists greedily by loss and diversity.
    """

    n_folds = 5
    screened_places = {"boosting": 8, "other": 6}
    final_places = {"boosting": 2, "other": 3}

    def _choose(self, examples: Examples) -> tuple[CachingCrossValidator, list[Config]]:
        validator = self._validator(examples, self.n_folds)
        configs = self.portfolio.runnable
        steps = race_configs(
            validator, configs, {"halving": self._halve}, self._all_have_places
        )
        latest_losses = {step.name: step.running_loss for step in steps}
        losses = {
            config: latest_losses[config.name]
            for config in configs
            if config.name in latest_losses
        }
        shortlist = first_of_each_group(
            sort_by_loss(losses), _get_family_group, self.screened_places.get
        )

        fold_f1 = validator.fold_scores(
            build_fit_specs(validator.data.validation_splits(), shortlist),
            metrics.weighted_f1(),
        )
        robust_f1 = {
            config: _robust_score(scores)
            for config, scores in group_scores_by_config(fold_f1)
            .get(SINGLE_TASK, {})
            .items()
        }
        finalists = first_of_each_group(
            best_first(robust_f1), _get_family_group, self.final_places.get
        )

        members = _rank_by_greedy_selection(validator, finalists) if finalists else []
        columns = {
            "stage int": dict.fromkeys(losses, 1)
            | dict.fromkeys(robust_f1, 2)
            | dict.fromkeys(members, 3),
            "screen_loss double": losses,
            "robust_score double": robust_f1,
            "pick_order int": {
                config: order for order, config in enumerate(members, start=1)
            },
        }
        self.leaderboard = self.portfolio.tabulate(
            examples.spark, columns, validator.errors()
        ).fillna(0, ["stage"])
        return validator, members

    def _all_have_places(self, configs: Sequence[Config]) -> bool:
        return len(
            first_of_each_group(configs, _get_family_group, self.screened_places.get)
        ) == len(configs)

    def _halve(
        self, _completed_folds: int, losses: Mapping[Config, float]
    ) -> list[Config]:
        """Keep the best half of each family group after every fold, without pruning below its quota."""
        groups = [_get_family_group(config) for config in losses]

        def get_group_limit(group: str) -> int:
            return max(self.screened_places[group], math.ceil(groups.count(group) / 2))

        return first_of_each_group(
            sort_by_loss(losses), _get_family_group, get_group_limit
        )


def _get_family_group(config: Config) -> str:
    return "boosting" if config.family == "boosting" else "other"


def _robust_score(scores: Sequence[float]) -> float:
    return median(scores) - MAD_TO_STDDEV * median(
        abs(score - median(scores)) for score in scores
    )


def _rank_by_greedy_selection(
    validator: CachingCrossValidator, finalists: Sequence[Config]
) -> list[Config]:
    predictions = validator.cross_validate(finalists).withColumnRenamed("name", "model")
    cases = common_cases(predictions, "task", ["row_id", "label"])
    steps = greedy_ensemble(cases, "task", len(finalists), keep_constant=True).select(
        "step", "model"
    )
    configs_by_name = {config.name: config for config in finalists}
    return [configs_by_name[name] for _, name in sorted(steps.collect())]
