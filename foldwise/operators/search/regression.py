"""Model selection for a numeric target."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import median

from pyspark.sql import DataFrame

from foldwise.functions import metrics
from foldwise.functions.missing import is_finite
from foldwise.functions.numeric import MAD_TO_STDDEV, array_mean
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import SINGLE_TASK, Examples, fit_layout
from foldwise.operators.learning.fitting import FittedModels, refit
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
    group_scores_by_config,
)
from foldwise.operators.search.portfolio import (
    Entry,
    Portfolio,
    best_first,
    first_of_each_group,
)
from foldwise.operators.tables.cleaning import SchemaAlignment
from foldwise.operators.tables.sampling import DEFAULT_SEED, fold_from_position

MEAN_BASELINE = Config("mean baseline", "baseline")
REGRESSOR_BY_FAMILY = {
    "tree": "tree_regressor",
    "forest": "forest_regressor",
    "boosting": "boosting_regressor",
}
BOOSTING_PLACES, OTHER_PLACES = 2, 3


@dataclass(frozen=True)
class AveragingRegressor:
    """An ensemble regressor that averages the predictions of its members."""

    schema: SchemaAlignment
    members: FittedModels

    def transform(self, df: DataFrame) -> DataFrame:
        """Return each `row_id` with its `prediction`, in the target's units."""
        scored_df = self.members.transform(self.schema.transform(df))
        return scored_df.select("row_id", array_mean("scores").alias("prediction"))


@dataclass(frozen=True)
class RegressorSelection:
    """The fitted ensemble, its out-of-fold `prediction` for each training row, and the leaderboard."""

    model: AveragingRegressor
    out_of_fold: DataFrame
    leaderboard: DataFrame


def to_regression_portfolio(portfolio: Portfolio) -> Portfolio:
    """Convert tree-based entries to squared-error regressors and logistic entries to ridge; reject the rest."""
    runnable, rejected = [], dict(portfolio.rejected)
    for config in portfolio.runnable:
        if config.family == "logistic":
            params = dict(config.params)
            runnable.append(
                Config(
                    config.name, "ridge", {"alpha": 1 / params.pop("C", 1.0)} | params
                )
            )
        elif config.family in REGRESSOR_BY_FAMILY:
            runnable.append(replace(config, family=REGRESSOR_BY_FAMILY[config.family]))
        else:
            rejected[config.name] = (
                f"the family {config.family} cannot predict a number"
            )
    return replace(portfolio, runnable=runnable, rejected=rejected)


def select_regressors(
    df: DataFrame,
    target: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    portfolio: Portfolio,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> RegressorSelection:
    """Fit an averaging ensemble of the top two boosting and top three other entries on rows with a finite target.

    Entries are ranked by their median per-fold MSE plus its scaled median absolute deviation (MAD).
    """
    train_df = df.filter(is_finite(target))
    regressors = to_regression_portfolio(portfolio)
    layout = fit_layout(train_df, numeric, categorical)
    examples = Examples.of_table(train_df, layout, seed, stratify=False, label=target)
    validator = CachingCrossValidator(
        FoldedExamples(examples, fold_from_position(n_folds), "median", seed=seed)
    )
    specs = build_fit_specs(
        validator.data.validation_splits(), [*regressors.runnable, MEAN_BASELINE]
    )
    fold_errors = group_scores_by_config(
        validator.fold_scores(specs, metrics.squared_error())
    ).get(SINGLE_TASK, {})
    losses = {config: _robust_loss(errors) for config, errors in fold_errors.items()}
    members = first_of_each_group(
        best_first(
            {
                config: -loss
                for config, loss in losses.items()
                if config != MEAN_BASELINE
            }
        ),
        lambda config: config.family == "boosting_regressor",
        lambda is_boosting: BOOSTING_PLACES if is_boosting else OTHER_PLACES,
    )
    if not members:
        raise ValueError("No entry of the portfolio could be validated on this table.")

    columns = {
        "fold_errors string": {
            config: json.dumps(errors) for config, errors in fold_errors.items()
        },
        "loss double": losses,
        "is_member boolean": {config: config in members for config in losses},
    }
    with_baseline = replace(
        regressors,
        entries=[
            *regressors.entries,
            Entry(MEAN_BASELINE.name, MEAN_BASELINE.family, None),
        ],
    )
    return RegressorSelection(
        AveragingRegressor(
            SchemaAlignment.of(df, ["row_id", *layout.columns]),
            refit(validator.data, layout, members),
        ),
        validator.cross_validate(members)
        .groupBy("row_id")
        .avg("score")
        .toDF("row_id", "prediction"),
        with_baseline.tabulate(df.sparkSession, columns, validator.errors()),
    )


def _robust_loss(errors: Sequence[float]) -> float:
    return median(errors) + MAD_TO_STDDEV * median(
        abs(error - median(errors)) for error in errors
    )
