"""Jobs for feature selection and feature attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise.functions import metrics
from foldwise.functions.columns import aliased
from foldwise.functions.numeric import round_for_comparison
from foldwise.operators.features import elimination, filters
from foldwise.operators.features.boruta import boruta
from foldwise.operators.features.explanation import (
    shapley_contributions,
    compute_permutation_importance,
)
from foldwise.operators.features.ranking import select_top_fraction
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples
from foldwise.operators.learning.fitting import (
    FULL_TABLE_SPLIT,
    explode_by_model,
    fit_models,
    refit,
)
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.relational.reshape import melt, union_tagged
from foldwise.operators.tables.imputation import fit_imputer
from foldwise.operators.tables.sampling import (
    DEFAULT_SEED,
    fold_from_key,
    fold_from_position,
)
from foldwise.plans import inputs
from foldwise.plans.inputs import NUMERIC_FEATURES, NUMERIC_LAYOUT
from foldwise.runtime import create_small_df, together

FOREST_CONFIG = Config(
    "forest", "forest", {"n_estimators": 100, "max_depth": 6, "min_samples_leaf": 5}
)
REGRESSION_FOREST_CONFIG = Config("forest", "forest_regressor", FOREST_CONFIG.params)
ELIMINATION_FOLDS = 3


def select_uncorrelated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features in each dataset that are constant or highly correlated with an earlier feature."""
    return filters.feature_redundancy(
        inputs.task_rows(spark, data_dir)
    ).withColumnRenamed("task", "dataset")


def select_univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by mutual information and by chi-square, selecting the top half for each method."""
    loans = inputs.load_labelled_loans(spark, data_dir)
    long_df = melt(
        fit_imputer(loans, NUMERIC_FEATURES).or_zero().transform(loans),
        ["label"],
        NUMERIC_FEATURES,
    )
    scorers = {
        "mutual_info": filters.mutual_information,
        "chi2": filters.chi_square_of_sums,
    }
    scores = union_tagged(
        {name: scorer(long_df, ["column_name"]) for name, scorer in scorers.items()},
        "method",
    )
    return select_top_fraction(
        scores.select("method", "column_name", "score"),
        ["method"],
        round_for_comparison("score"),
        NUMERIC_FEATURES,
    )


def select_by_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their importance in a random forest and in gradient-boosted trees."""
    boosting_config = Config(
        "boosting", "boosting", {"n_estimators": 10, "min_samples_leaf": 10}
    )
    fitted = fit_models(
        inputs.load_labelled_loans(spark, data_dir),
        NUMERIC_LAYOUT,
        [FOREST_CONFIG, boosting_config],
    )
    rows = [
        (name, feature, importance)
        for name, model in fitted.models.items()
        for feature, importance in zip(NUMERIC_FEATURES, model.importances())
    ]
    importances = create_small_df(
        spark, rows, "model string, column_name string, importance double"
    )
    return select_top_fraction(importances, ["model"], "importance", NUMERIC_FEATURES)


def select_regression_features(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank numeric predictors of profit by mutual information and by forest importance; select the top 90% of each."""
    loans = inputs.load_loans_with_profit(spark, data_dir)

    def compute_mutual_info() -> DataFrame:
        imputed = fit_imputer(loans, NUMERIC_FEATURES).or_zero().transform(loans)
        long_df = melt(
            imputed.withColumn("label", filters.quantile_bin(loans, "profit")),
            ["label"],
            NUMERIC_FEATURES,
        )
        return filters.mutual_information(long_df, ["column_name"]).select(
            "column_name", round_for_comparison("score")
        )

    def compute_forest_importances() -> DataFrame:
        (forest,) = fit_models(
            loans, NUMERIC_LAYOUT, [REGRESSION_FOREST_CONFIG], seed=seed
        ).models.values()
        return create_small_df(
            spark,
            zip(NUMERIC_FEATURES, forest.importances()),
            "column_name string, score double",
        )

    def rank_features(scores: DataFrame, score_column: str, method: str) -> DataFrame:
        ranked = select_top_fraction(
            scores.toDF("column_name", score_column),
            [],
            score_column,
            NUMERIC_FEATURES,
            share=0.9,
        )
        return ranked.toDF(
            "column_name", score_column, f"{method}_position", f"{method}_selected"
        )

    mutual_info, importances = together(
        spark, compute_mutual_info, compute_forest_importances
    )
    return rank_features(mutual_info, "mutual_info", "info").join(
        rank_features(importances, "importance", "forest"), "column_name"
    )


def select_boruta(
    spark: SparkSession, data_dir: str, max_rounds: int = 20
) -> DataFrame:
    """Run Boruta to find the numeric features that significantly outperform permuted shadow features."""
    return boruta(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_FEATURES, max_rounds
    )


def select_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination on the numeric features and report the cross-validated AUC after each step."""
    examples = Examples.of_table(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_LAYOUT
    )
    data = FoldedExamples(
        examples,
        fold_from_key("row_id", ELIMINATION_FOLDS),
        "median",
        standardize=False,
    )
    steps = elimination.eliminate_backward(data, ELIMINATION_FOLDS)
    feature_names = dict(enumerate(NUMERIC_FEATURES))
    rows = [
        (
            index,
            feature_names.get(step.removed),
            len(step.kept),
            step.auc,
            step is elimination.best_step(steps),
        )
        for index, step in enumerate(steps)
    ]
    return create_small_df(
        spark,
        rows,
        "step int, removed string, n_features int, auc double, is_best boolean",
    )


def select_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the numeric features with a sparse linear model and a forest, then apply backward elimination."""
    selection = elimination.fit_hybrid_selection(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_FEATURES
    )
    screening = selection.screen
    rows = [
        (
            name,
            weight,
            importance,
            name in screening.survivors(),
            name in selection.selected,
        )
        for name, weight, importance in zip(
            screening.columns, screening.weights, screening.importances
        )
    ]
    schema = "column_name string, l1_weight double, tree_importance double, screened boolean, selected boolean"
    return create_small_df(spark, rows, schema)


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the drop in a random forest's holdout accuracy when each numeric feature is permuted."""
    examples = Examples.of_table(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_LAYOUT, seed
    )
    data = FoldedExamples(
        examples, fold_from_position(1, holdout_percent=20), "median", seed=seed
    )
    forest = refit(data, NUMERIC_LAYOUT, [FOREST_CONFIG]).models[FOREST_CONFIG.name]
    importances = compute_permutation_importance(
        forest,
        data.held_out_rows(FULL_TABLE_SPLIT),
        len(NUMERIC_FEATURES),
        metrics.accuracy(),
        seed=seed,
    )
    output_columns = aliased(
        column_name=lit(list(NUMERIC_FEATURES))[col("feature")],
        n_holdout=col("n_rows"),
        base_accuracy=col("base"),
    )
    return select_top_fraction(
        importances.select(*output_columns, "importance", "importance_std"),
        [],
        "importance",
        NUMERIC_FEATURES,
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for each new loan's logistic regression probability, relative to an average loan."""
    fitted = fit_models(
        inputs.load_labelled_loans(spark, data_dir),
        NUMERIC_LAYOUT,
        [Config("logistic", "logistic")],
    )
    prepared = fitted.prepare(inputs.new_loans(spark, data_dir, NUMERIC_FEATURES))
    explanations = shapley_contributions(
        fitted.models["logistic"], prepared, background=[[0.0] * len(NUMERIC_FEATURES)]
    )
    return explanations.select(
        "*",
        explode_by_model(
            NUMERIC_FEATURES, "contributions", "column_name", "contribution"
        ),
    ).select(
        "row_id",
        "column_name",
        col("score").alias("probability"),
        "base_value",
        "contribution",
    )
