"""Models fitted on a full table, bundled with the preprocessing needed to score new rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline, lit

from foldwise.operators.learning.category_means import CategoryMeanEncoder
from foldwise.operators.learning.configs import Config, FitSpec, Split
from foldwise.operators.learning.examples import SINGLE_TASK, Examples, FeatureLayout
from foldwise.operators.learning.families import fit_all_or_raise
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.models import Model
from foldwise.operators.learning.preparation import Preparation
from foldwise.operators.tables.sampling import DEFAULT_SEED, HOLDOUT
from foldwise.runtime import map_concurrently, together

FULL_TABLE_SPLIT = Split(SINGLE_TASK, HOLDOUT)


def with_scores(prepared_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add `scores`, an array with one element per model, to rows with preprocessed `features`."""
    score_cols = [f"_score_{index}" for index in range(len(models))]
    for model, score_col in zip(models, score_cols):
        prepared_df = model.with_score(prepared_df, score_col)
    return prepared_df.withColumn("scores", array(*score_cols)).drop(*score_cols)


def explode_by_model(
    model_names: Sequence[str], values: Column | str, *output_cols: str
) -> Column:
    """Explode an array into one row per model. `values` must be in the order of `model_names`."""
    return inline(arrays_zip(lit(list(model_names)), values)).alias(*output_cols)


@dataclass(frozen=True)
class FittedModels:
    """Named models sharing a feature layout and preprocessing. Those in `on_compact_view` use `compact_preparation`."""

    layout: FeatureLayout
    preparation: Preparation
    models: dict[str, Model]
    category_means: CategoryMeanEncoder | None = None
    compact_preparation: Preparation | None = None
    on_compact_view: Sequence[str] = ()

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the preprocessed `features` to raw rows."""
        return self.preparation.transform(self._unprepared(df))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `scores`, in model order, to raw rows."""
        return self.with_features_and_scores(df).drop("features")

    def with_features_and_scores(self, df: DataFrame) -> DataFrame:
        """Add both the preprocessed `features` and the `scores` to raw rows."""
        score_cols = {name: f"_score_{index}" for index, name in enumerate(self.models)}
        result_df = self._unprepared(df)
        if self.on_compact_view:
            result_df = self.compact_preparation.transform(
                result_df.withColumn("_raw", col("features"))
            )
            for name in self.on_compact_view:
                result_df = self.models[name].with_score(result_df, score_cols[name])
            result_df = result_df.withColumn("features", col("_raw")).drop("_raw")
        result_df = self.preparation.transform(result_df)
        for name, model in self.models.items():
            if name not in self.on_compact_view:
                result_df = model.with_score(result_df, score_cols[name])
        return result_df.withColumn("scores", array(*score_cols.values())).drop(
            *score_cols.values()
        )

    def scores(
        self, df: DataFrame, name: str = "name", value: str = "score"
    ) -> DataFrame:
        """Return one row per `row_id` and model, with its probability or predicted value."""
        return self.transform(df).select(
            "row_id", explode_by_model(self.models, "scores", name, value)
        )

    def margins(
        self, df: DataFrame, name: str = "name", value: str = "margin"
    ) -> DataFrame:
        """Return one row per `row_id` and model, with its log odds or decision value. Tree models have no margin."""
        margins = array(*(model.margin_column() for model in self.models.values()))
        margins_df = self.prepare(df).withColumn("margins", margins)
        return margins_df.select(
            "row_id", explode_by_model(self.models, "margins", name, value)
        )

    def _unprepared(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumns(self.layout.arrays())
        return (
            self.category_means.transform(features_df)
            if self.category_means
            else features_df
        )


def refit(
    data: FoldedExamples,
    layout: FeatureLayout,
    configs: Sequence[Config],
    task: str = SINGLE_TASK,
) -> FittedModels:
    """Fit configurations on all folds of one task's examples."""
    return refit_tasks(data, layout, configs, [task])[0]


def refit_tasks(
    data: FoldedExamples,
    layout: FeatureLayout,
    configs: Sequence[Config],
    tasks: Sequence[str],
) -> list[FittedModels]:
    """Fit configurations on all folds of each task, sharing passes over the examples across tasks."""
    splits = [Split(task, HOLDOUT) for task in tasks]
    fits = [FitSpec(split, config) for split in splits for config in configs]
    models, encoders = together(
        data.spark,
        lambda: dict(zip(fits, fit_all_or_raise(data, fits))),
        lambda: map_concurrently(data.spark, data.category_means, tasks),
    )
    compact_names = [
        config.name for config in configs if data.view_for(config) is not data
    ]

    def build_fitted_models(
        split: Split, encoder: CategoryMeanEncoder | None
    ) -> FittedModels:
        split_models = {
            config.name: models[FitSpec(split, config)] for config in configs
        }
        return FittedModels(
            layout,
            data.preparation(split),
            split_models,
            encoder,
            data.compact.preparation(split),
            compact_names,
        )

    return list(map(build_fitted_models, splits, encoders))


def fit_models(
    df: DataFrame,
    layout: FeatureLayout,
    configs: Sequence[Config],
    fill: str = "median",
    standardize: bool = True,
    seed: int = DEFAULT_SEED,
) -> FittedModels:
    """Fit configurations on a table with `row_id` and a numeric `label`, after imputation and standardization."""
    data = FoldedExamples(
        Examples.of_table(df, layout), fill=fill, standardize=standardize, seed=seed
    )
    return refit(data, layout, configs)
