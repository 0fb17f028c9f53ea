"""Bootstrap aggregation (bagging) for any base learner."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    flatten,
    size,
    struct,
)

from foldwise.functions.columns import double_array_literal, integers
from foldwise.operators.learning.configs import Config, FitSpec
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.families import fit_all_or_raise
from foldwise.operators.learning.fitting import with_scores
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.models import Model
from foldwise.operators.learning.preparation import Preparation
from foldwise.operators.relational.ordering import seeded_uniform
from foldwise.operators.tables.sampling import DEFAULT_SEED

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a large table's bootstrap sample.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


@dataclass(frozen=True)
class ResampledEnsemble:
    """An ensemble that holds the fitted preprocessing and one model per learner for each resample of a table."""

    fits: Sequence[tuple[Preparation, Sequence[Model]]]

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `scores` with each learner's mean score across resamples. `features` keeps its raw values."""
        score_cols = [f"_fit_{index}" for index in range(len(self.fits))]
        df = df.withColumnRenamed("features", "_raw")
        for (preparation, models), score_col in zip(self.fits, score_cols):
            prepared_df = preparation.transform(df.withColumn("features", col("_raw")))
            df = with_scores(prepared_df, models).withColumnRenamed("scores", score_col)
        learner_indices = range(len(self.fits[0][1]))
        mean_scores = (
            sum(col(score_col)[index] for score_col in score_cols) / len(score_cols)
            for index in learner_indices
        )
        return df.withColumns(
            {"scores": array(*mean_scores), "features": col("_raw")}
        ).drop("_raw", *score_cols)


@dataclass(frozen=True)
class BaggedModel:
    """An ensemble of models from one base learner, each fitted on a different bootstrap sample."""

    layout: FeatureLayout
    committee: ResampledEnsemble

    def transform(self, df: DataFrame) -> DataFrame:
        """Return each `row_id` with its mean `score` across the models."""
        scored_df = self.committee.with_scores(
            df.select("row_id", self.layout.features().alias("features"))
        )
        return scored_df.select("row_id", col("scores")[0].alias("score"))


def draw_bag_ids(n_bags: int, seed: int = DEFAULT_SEED) -> Column:
    """Return an array of a row's bag IDs, each repeated once per draw. Counts are sampled independently per row."""
    cdf = double_array_literal(_POISSON_CDF)

    def repeat_bag_id(bag_id: Column) -> Column:
        return array_repeat(
            bag_id,
            size(
                F.filter(
                    cdf, lambda prob: prob <= seeded_uniform("row_id", bag_id + seed)
                )
            ),
        )

    return flatten(F.transform(integers(range(n_bags)), repeat_bag_id))


def bootstrap_samples(
    df: DataFrame, n_bags: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows with replacement, identifying each bootstrap sample by `bag`. Requires no shuffle."""
    return df.withColumn("bag", explode(draw_bag_ids(n_bags, seed)))


def fit_bagged(
    df: DataFrame,
    layout: FeatureLayout,
    config: Config,
    n_bags: int = 10,
    seed: int = DEFAULT_SEED,
) -> BaggedModel:
    """Fit `config`, including preprocessing, on each bootstrap sample. `df` must have `row_id` and `label`."""
    if layout.categories:
        raise ValueError("Bagging takes numeric features; encode the categories first.")
    bag_tasks = F.transform(
        draw_bag_ids(n_bags, seed),
        lambda bag_id: struct(bag_id.cast("string").alias("task")),
    )
    data = FoldedExamples(Examples.of_table(df, layout, variants=bag_tasks), seed=seed)
    models = fit_all_or_raise(
        data, [FitSpec(split, config) for split in data.final_splits()]
    )
    fits = [
        (data.preparation(split), [model])
        for split, model in zip(data.final_splits(), models)
    ]
    return BaggedModel(layout, ResampledEnsemble(fits))
