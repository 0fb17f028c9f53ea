"""Iterative imputation that predicts missing values from the other columns using chained regressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    desc,
    expr,
    lit,
    struct,
    when,
)

from foldwise.functions.columns import column, double_sql, map_lookup, aliased, quoted
from foldwise.functions.missing import finite, present_text
from foldwise.functions.numeric import clip, sum_sql
from foldwise.operators.learning.examples import (
    FeatureLayout,
    materialize_deterministically,
)
from foldwise.operators.tables.imputation import Imputer, fit_imputer
from foldwise.operators.tables.statistics import (
    NumericSummary,
    summarize_numeric_columns,
)
from foldwise.runtime import collect_bounded, map_concurrently, materialize, together

PENALTY = 1e-3


@dataclass(frozen=True)
class WeightedSum:
    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        terms = [
            f"{quoted(name)} * {double_sql(weight)}"
            for name, weight in self.weights.items()
        ]
        return expr(sum_sql([double_sql(self.intercept), *terms]))


@dataclass(frozen=True)
class NumericPredictor:
    """A linear predictor whose output is clipped to the column's observed range."""

    prediction: WeightedSum
    lowest: float
    highest: float

    def value(self) -> Column:
        return clip(self.prediction.value(), self.lowest, self.highest)


@dataclass(frozen=True)
class CategoricalPredictor:
    """A linear classifier that predicts the category with the highest margin."""

    margins: dict[str, WeightedSum]

    def value(self) -> Column:
        candidates = (
            struct(*aliased(margin=margin.value(), category=lit(name)))
            for name, margin in self.margins.items()
        )
        return array_max(array(*candidates)).category


@dataclass(frozen=True)
class ModelImputer:
    """An imputer that applies simple imputation followed by each fitted pass.

    Adds `n_filled` and leaves observed values unchanged.
    """

    targets: Sequence[str]
    start: Imputer
    passes: Sequence[dict[str, NumericPredictor | CategoricalPredictor]]

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_df = _apply_initial_imputation(df, self.targets, self.start)
        for predictors in self.passes:
            imputed_df = imputed_df.withColumns(_build_imputed_columns(predictors))
        n_filled = sum(_was_missing(name).cast("int") for name in self.targets)
        return imputed_df.withColumn("n_filled", n_filled).drop("_missing")


def fit_model_imputer(
    df: DataFrame,
    targets: Sequence[str],
    numeric_cols: Sequence[str],
    max_passes: int = 5,
    tolerance: float = 0.02,
) -> ModelImputer:
    """Fit an imputer that predicts each target from the other `numeric_cols`, training on rows where it is observed.

    Numeric regressions within a pass all read the previous pass's values, so they run concurrently. Iteration
    stops once the mean absolute change in each column's imputed values is below `tolerance` standard
    deviations. Categorical columns are predicted once, at the end.
    """
    spark = df.sparkSession
    categorical_cols = [name for name in targets if name not in numeric_cols]
    median_imputer, mode_imputer, summaries, n_rows = together(
        spark,
        lambda: fit_imputer(df, numeric_cols),
        lambda: fit_imputer(df, categorical_cols, "mode"),
        lambda: summarize_numeric_columns(df, numeric_cols),
        df.count,
    )
    initial_imputer = Imputer(median_imputer.numbers, mode_imputer.texts)
    inputs = {name: summary for name, summary in summaries.items() if summary.deviation}
    numeric_targets = [name for name in targets if name in inputs and len(inputs) > 1]
    initial_df = _apply_initial_imputation(
        df.select("row_id", *map(column, [*numeric_cols, *categorical_cols])),
        targets,
        initial_imputer,
    )
    imputed_df = materialize_deterministically(initial_df, n_rows * len(numeric_cols))
    passes = []

    while numeric_targets and len(passes) < max_passes:
        passes.append(
            dict(
                zip(
                    numeric_targets,
                    map_concurrently(
                        spark,
                        partial(_fit_numeric_predictor, imputed_df, inputs),
                        numeric_targets,
                    ),
                )
            )
        )
        imputed_cols = _build_imputed_columns(passes[-1])
        changes_df = imputed_df.agg(
            *(
                _mean_absolute_change(name, value) / inputs[name].deviation
                for name, value in imputed_cols.items()
            )
        )
        imputed_df = materialize(imputed_df.withColumns(imputed_cols))
        if all((change or 0.0) < tolerance for change in changes_df.collect()[0]):
            break
    categorical_targets = [
        name
        for name in categorical_cols
        if inputs and initial_imputer.texts[name] is not None
    ]
    categorical_pass = dict(
        zip(
            categorical_targets,
            map_concurrently(
                spark,
                partial(_fit_categorical_predictor, imputed_df, list(inputs)),
                categorical_targets,
            ),
        )
    )
    return ModelImputer(list(targets), initial_imputer, [*passes, categorical_pass])


def _was_missing(name: str) -> Column:
    return col("_missing")[name]


def _apply_initial_imputation(
    df: DataFrame, targets: Sequence[str], imputer: Imputer
) -> DataFrame:
    missing_flags = (
        (finite if name in imputer.numbers else present_text)(name).isNull().alias(name)
        for name in targets
    )
    return imputer.transform(df.withColumn("_missing", struct(*missing_flags)))


def _build_imputed_columns(
    predictors: dict[str, NumericPredictor | CategoricalPredictor],
) -> dict[str, Column]:
    return {
        name: when(_was_missing(name), predictor.value()).otherwise(column(name))
        for name, predictor in predictors.items()
    }


def _mean_absolute_change(name: str, imputed_col: Column) -> Column:
    return avg(when(_was_missing(name), F.abs(imputed_col - column(name))))


def _training_rows(
    rows: DataFrame, name: str, inputs: Sequence[str], label: Column
) -> DataFrame:
    features = array_to_vector(FeatureLayout(inputs).features())
    return rows.filter(~_was_missing(name) & label.isNotNull()).select(
        *aliased(features=features, label=label)
    )


def _fit_numeric_predictor(
    rows: DataFrame, inputs: dict[str, NumericSummary], name: str
) -> NumericPredictor:
    feature_cols = [col_name for col_name in inputs if col_name != name]
    target_summary = inputs[name]
    model = LinearRegression(regParam=PENALTY * target_summary.deviation).fit(
        _training_rows(rows, name, feature_cols, column(name))
    )
    prediction = WeightedSum(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray()))
    )
    return NumericPredictor(prediction, target_summary.minimum, target_summary.maximum)


def _fit_categorical_predictor(
    rows: DataFrame, inputs: Sequence[str], name: str
) -> CategoricalPredictor:
    counts_df = (
        rows.filter(~_was_missing(name))
        .groupBy(column(name))
        .count()
        .orderBy(desc("count"), column(name))
    )
    codes = {
        category: code
        for code, (category, _) in enumerate(
            collect_bounded(counts_df, f"values of {name}")
        )
    }
    estimator = LogisticRegression(family="multinomial", regParam=PENALTY, tol=1e-4)
    model = estimator.fit(_training_rows(rows, name, inputs, map_lookup(name, codes)))
    class_params = zip(
        codes, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )
    return CategoricalPredictor(
        {
            category: WeightedSum(intercept, dict(zip(inputs, weights)))
            for category, intercept, weights in class_params
        }
    )
