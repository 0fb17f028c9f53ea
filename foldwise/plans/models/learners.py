"""Jobs that fit each model family on the training loans and score new loans.

Unless noted otherwise, each job uses the ten numeric features, median-imputed and standardized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from foldwise.functions import metrics
from foldwise.functions.columns import aliased
from foldwise.functions.numeric import sigmoid
from foldwise.operators.learning.bagging import fit_bagged
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.fitting import FittedModels, fit_models
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.neighbours import NeighbourIndex, neighbour_vote
from foldwise.operators.learning.validation import CachingCrossValidator
from foldwise.operators.relational.reshape import pivot_values, union_tagged
from foldwise.operators.search.predictor import Predictor, SingleModel
from foldwise.operators.search.stacking import fit_layered_stack
from foldwise.operators.tables.sampling import (
    DEFAULT_SEED,
    fold_from_key,
    fold_from_position,
)
from foldwise.plans import inputs
from foldwise.plans.inputs import (
    DEFAULTED_LABEL_MAPPING,
    NUMERIC_FEATURES,
    NUMERIC_LAYOUT,
)
from foldwise.runtime import map_concurrently, materialize
from foldwise.sources.outputs import JobOutput

L1_RATIOS = {"l2": 0.0, "elasticnet": 0.5, "l1": 1.0}
STACK_LAYER_CONFIGS = (
    Config("logistic", "logistic"),
    Config("forest", "forest", {"n_estimators": 20, "min_samples_leaf": 10}),
)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression with L2, elastic-net and L1 penalties."""
    configs = [
        Config(
            penalty,
            "logistic",
            {"C": 0.1, "l1_ratio": l1_ratio, "class_weight": "balanced"},
        )
        for penalty, l1_ratio in L1_RATIOS.items()
    ]
    fitted, new_loans = _fit(spark, data_dir, configs)
    return _with_prediction(fitted.scores(new_loans, "penalty", "probability"))


def fit_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear and RBF-kernel SVMs, converting their margins to probabilities with a sigmoid."""
    configs = [
        Config(kernel, "svm", {"C": 1.0, "kernel": kernel, "gamma": 0.1})
        for kernel in ("linear", "rbf")
    ]
    fitted, new_loans = _fit(spark, data_dir, configs)
    return _with_prediction(
        fitted.margins(new_loans, "kernel").withColumn("probability", sigmoid("margin"))
    )


def fit_tree_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree, a random forest, extra trees and bagged trees."""
    params = {"n_estimators": 20, "min_samples_leaf": 20}
    ensemble_configs = [
        Config(name, name, params) for name in ("forest", "extra_trees", "bagging")
    ]
    fitted, new_loans = _fit(
        spark,
        data_dir,
        [Config("tree", "tree", {"min_samples_leaf": 50}), *ensemble_configs],
    )
    return _with_prediction(fitted.scores(new_loans, "model", "probability"))


def fit_bagging(spark: SparkSession, data_dir: str, n_bags: int = 10) -> DataFrame:
    """Fit logistic regression on bootstrap samples with mean-imputed features and average the predictions."""
    bagged = fit_bagged(
        inputs.load_labelled_loans(spark, data_dir),
        NUMERIC_LAYOUT,
        Config("logistic", "logistic"),
        n_bags,
    )
    scored = bagged.transform(inputs.new_loans(spark, data_dir, NUMERIC_FEATURES))
    return _with_prediction(scored.withColumnRenamed("score", "probability"))


def fit_boosting(spark: SparkSession, data_dir: str, max_rounds: int = 30) -> DataFrame:
    """Fit gradient-boosted trees with early stopping on the loss of a random 20% validation split."""
    params = {
        "n_estimators": max_rounds,
        "min_samples_leaf": 20,
        "validation_percent": 20,
    }
    fitted, new_loans = _fit(spark, data_dir, [Config("boosting", "boosting", params)])
    round_counts = {
        "n_rounds": lit(fitted.models["boosting"].model.getNumTrees),
        "max_rounds": lit(max_rounds),
    }
    return _with_prediction(
        fitted.scores(new_loans, value="probability").drop("name")
    ).withColumns(round_counts)


def fit_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost with 100 decision stumps; `vote_share` is the weighted fraction of votes for default."""
    fitted, new_loans = _fit(
        spark, data_dir, [Config("adaboost", "adaboost", {"n_estimators": 100})]
    )
    predictions = _with_prediction(
        fitted.scores(new_loans, value="vote_share").drop("name"), "vote_share"
    )
    return predictions.withColumn("n_rounds", lit(fitted.models["adaboost"].n_stumps))


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian and Bernoulli naive Bayes and predict the log odds of default."""
    fitted, new_loans = _fit(
        spark,
        data_dir,
        [Config("gaussian", "naive_bayes"), Config("bernoulli", "bernoulli_bayes")],
    )
    return _with_prediction(
        fitted.margins(new_loans, "kind", "log_odds"), "log_odds", threshold=0.0
    )


def fit_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear and quadratic discriminant analysis and predict the log odds of default."""
    fitted, new_loans = _fit(
        spark,
        data_dir,
        [
            Config("linear", "discriminant"),
            Config("quadratic", "quadratic_discriminant"),
        ],
    )
    return _with_prediction(
        fitted.margins(new_loans, "kind", "log_odds"), "log_odds", threshold=0.0
    )


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multilayer perceptron with one hidden layer."""
    fitted, new_loans = _fit(spark, data_dir, [Config("network", "network")])
    return _with_prediction(fitted.scores(new_loans, value="probability").drop("name"))


def fit_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new loans with exact k-NN (k=5) on four features, using Manhattan and Euclidean distances."""
    layout = FeatureLayout(["age", "amount", "debt_ratio", "on_time_pct"])
    fitted, new_loans = _fit(
        spark, data_dir, [Config("knn", "knn", {"n_neighbors": 5})], layout
    )
    queries = materialize(fitted.prepare(new_loans))
    index = fitted.models["knn"].index
    vote_aggs = aliased(
        nearest_id=min_by("neighbour_id", "position"),
        uniform_share=neighbour_vote(),
        weighted_share=neighbour_vote(by_distance=True),
    )
    norm_orders = (1, 2)
    results = map_concurrently(
        spark,
        lambda p: index.search(queries, p).groupBy("space", "row_id").agg(*vote_aggs),
        norm_orders,
    )
    return union_tagged(dict(zip(norm_orders, results)), "p").select(
        "row_id", "p", "nearest_id", "uniform_share", "weighted_share"
    )


def knn_join_approx(
    spark: SparkSession, data_dir: str, slack: float = 0.6
) -> DataFrame:
    """Find five approximate nearest neighbours per new loan on all ten features; lower `slack` improves recall."""
    loans = inputs.load_loans(spark, data_dir)
    preprocessor = fit_models(loans.withColumn("label", lit(0)), NUMERIC_LAYOUT, [])
    index = NeighbourIndex.build(preprocessor.prepare(loans), k=5)
    neighbours = index.search(
        preprocessor.prepare(inputs.new_loans(spark, data_dir, NUMERIC_FEATURES)),
        slack=slack,
    )
    return neighbours.select("row_id", "position", "neighbour_id", "distance")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge regression of profit with a mean baseline, reporting held-out MSE and R2 for five folds."""
    examples = Examples.of_table(
        inputs.load_loans_with_profit(spark, data_dir), NUMERIC_LAYOUT
    )
    validator = CachingCrossValidator(
        FoldedExamples(examples, fold_from_key("row_id", 5), "median")
    )
    predictions = validator.cross_validate(
        [Config("baseline", "baseline"), Config("ridge", "ridge")]
    )
    return predictions.groupBy(col("name").alias("model"), "fold").agg(
        *aliased(n_rows=count("*"), mse=metrics.squared_error(), r2=metrics.r_squared())
    )


def fit_ridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge classifier in a single pass, using least squares on labels encoded as -1 and 1."""
    fitted, new_loans = _fit(spark, data_dir, [Config("ridge", "ridge_classifier")])
    return _with_prediction(
        fitted.margins(new_loans).drop("name"), "margin", threshold=0.0
    )


def regression_ensemble(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold profit predictions from a random forest, gradient-boosted trees and their average."""
    examples = Examples.of_table(
        inputs.load_loans_with_profit(spark, data_dir),
        NUMERIC_LAYOUT,
        seed,
        stratify=False,
    )
    configs = [
        Config(
            "forest_value",
            "forest_regressor",
            {"n_estimators": 20, "min_samples_leaf": 5},
        ),
        Config(
            "boosting_value",
            "boosting_regressor",
            {"n_estimators": 15, "learning_rate": 0.3, "min_samples_leaf": 10},
        ),
    ]
    predictions = CachingCrossValidator(
        FoldedExamples(examples, fold_from_position(3), "median", seed=seed)
    ).cross_validate(configs)
    model_columns = {config.name: config.name for config in configs}
    wide_df = pivot_values(
        predictions, ["row_id", "label", "fold"], "name", model_columns, F.max("score")
    )
    return wide_df.withColumnRenamed("label", "profit").withColumn(
        "prediction", sum(map(col, model_columns)) / len(model_columns)
    )


def stack_multilayer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack two layers of a linear model and a forest with a logistic meta-learner, all trained out of fold."""
    stack = fit_layered_stack(
        inputs.load_labelled_loans(spark, data_dir),
        NUMERIC_FEATURES,
        [STACK_LAYER_CONFIGS] * 2,
    )
    layer_means = (
        col("layer_means")[layer].alias(name)
        for layer, name in enumerate(["layer1_mean", "layer2_mean", "probability"])
    )
    return stack.transform(inputs.new_loans(spark, data_dir, NUMERIC_FEATURES)).select(
        "row_id", *layer_means
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a logistic regression with its preprocessing, reload it from the saved files only, and score new loans.

    The new loans are missing one training column and have extra columns. Predictions are written as CSV.
    """
    output = JobOutput(spark, output_dir, "score_saved_model")
    model = SingleModel(Config("logistic", "logistic"))
    model.fit(
        inputs.load_loans(spark, data_dir),
        DEFAULTED_LABEL_MAPPING,
        [*NUMERIC_FEATURES, "has_phone"],
        ["housing"],
    )
    model.save(spark, output.path("model"))
    predictions = Predictor.load(spark, output.path("model")).predict(
        inputs.new_loans(spark, data_dir)
    )
    return output.table(predictions, "predictions", "csv")


def _fit(
    spark: SparkSession,
    data_dir: str,
    configs: Sequence[Config],
    layout: FeatureLayout = NUMERIC_LAYOUT,
) -> tuple[FittedModels, DataFrame]:
    """Fit `configs` on the labelled loans and return the fitted models and the new loans to score."""
    fitted = fit_models(inputs.load_labelled_loans(spark, data_dir), layout, configs)
    return fitted, inputs.new_loans(spark, data_dir, layout.numeric)


def _with_prediction(
    scored: DataFrame,
    score_column: str = "probability",
    threshold: float = metrics.DEFAULT_THRESHOLD,
) -> DataFrame:
    return scored.withColumn(
        "prediction", DEFAULTED_LABEL_MAPPING.predicted(score_column, threshold)
    )
