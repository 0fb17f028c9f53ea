"""Learning curves: validation performance as a function of training set size."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, struct, transform

from foldwise.functions.columns import integers
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
    group_scores_by_config,
)
from foldwise.operators.relational.ordering import assign_random_positions
from foldwise.operators.tables.sampling import (
    DEFAULT_SEED,
    SAMPLE_PERCENTS,
    fold_from_position,
    is_in_sample,
)
from foldwise.runtime import create_small_df


def auc_by_sample_size(
    df: DataFrame,
    config: Config,
    percents: Sequence[int] = SAMPLE_PERCENTS,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate a configuration on nested, stratified samples of every task's rows.

    Returns one row per `task` and `percent`, with the sample's `n_rows`, its mean `auc` (null if any fold
    lacks a class), and the `ratio` to the largest sample's AUC. Each sample is treated as a separate task,
    so all fits run together on a single materialized copy of the data.
    """
    permuted_df = assign_random_positions(df, "row_id", seed, by=["task", "label"])
    samples = transform(
        F.filter(integers(percents), is_in_sample),
        lambda percent: struct(concat_ws("%", percent, "task").alias("task")),
    )
    data = FoldedExamples(
        Examples(permuted_df, variants=samples), fold_from_position(n_folds), seed=seed
    )
    scores = group_scores_by_config(
        CachingCrossValidator(data).fold_scores(
            build_fit_specs(data.validation_splits(), [config])
        )
    )
    aucs = {
        sample: fmean(by_config[config])
        for sample, by_config in scores.items()
        if len(by_config[config]) == n_folds
    }

    points = []
    for task in sorted({sample.partition("%")[2] for sample in data.examples.sizes}):
        largest_sample_auc = aucs.get(f"{max(percents)}%{task}")
        for percent in percents:
            sample = f"{percent}%{task}"
            ratio = (
                aucs[sample] / largest_sample_auc
                if sample in aucs and largest_sample_auc
                else None
            )
            points.append(
                (
                    task,
                    percent,
                    data.examples.sizes.get(sample, 0),
                    aucs.get(sample),
                    ratio,
                )
            )
    return create_small_df(
        df.sparkSession,
        points,
        "task string, percent int, n_rows bigint, auc double, ratio double",
    )
