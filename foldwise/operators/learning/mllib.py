"""Model families trained with MLlib: decision trees, random forests, gradient boosting, SVMs and neural networks.

Classification trees and forests are fitted as regressors on the 0/1 label. Variance and Gini impurity then
choose the same splits and a leaf's mean is its probability, but MLlib skips the pass that counts the classes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldwise.functions.columns import double_sql
from foldwise.functions.matrices import map_matrix
from foldwise.operators.learning.configs import FitSpec
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.kernels import KernelMachine, random_features
from foldwise.operators.learning.linear import LinearModel
from foldwise.operators.learning.models import ArrayModel
from foldwise.operators.relational.ordering import seeded_uniform
from foldwise.runtime import map_concurrently

# MLlib serializes all unfinished trees of a forest with every task, so large forests are trained in chunks.
TREES_PER_GROVE = 200
# MLlib's boosting checkpoints per-row errors every ten rounds to truncate lineage. Runs up to this length don't need it.
ROUNDS_WITHOUT_CHECKPOINT = 30

_COLUMN_PARAMS = {"featuresCol": "_vector", "labelCol": "label"}


@dataclass(frozen=True)
class MllibModel:
    """Adapts an MLlib classifier or regressor to the common scoring interface."""

    model: Transformer

    def with_score(self, df: DataFrame, output: str = "score") -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        score = (
            vector_to_array("_score")[1]
            if self.model.hasParam("probabilityCol")
            else col("_score")
        )
        return scored_df.withColumn(output, score).drop("_vector", "_score")

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total impurity decrease (tree models only)."""
        return self.model.featureImportances.toArray()


@dataclass(frozen=True)
class ChunkedForest:
    """A large forest stored as smaller subforests, weighted by their tree counts."""

    groves: Sequence[MllibModel]
    sizes: Sequence[int]

    def with_score(self, df: DataFrame, output: str = "score") -> DataFrame:
        score_cols = [f"_grove_{index}" for index in range(len(self.groves))]
        for subforest, score_col in zip(self.groves, score_cols):
            df = subforest.with_score(df, score_col)
        weighted_sum = sum(
            col(score_col) * n_trees
            for score_col, n_trees in zip(score_cols, self.sizes)
        )
        return df.withColumn(output, weighted_sum / sum(self.sizes)).drop(*score_cols)

    def importances(self) -> np.ndarray:
        return np.average(
            [subforest.importances() for subforest in self.groves],
            axis=0,
            weights=self.sizes,
        )


def fit_tree(data: FoldedExamples, fit: FitSpec) -> MllibModel:
    """Fit a single decision tree."""
    return _fit_for_scoring(
        DecisionTreeRegressor(**_build_tree_params(data, fit)),
        _build_training_df(data, fit),
    )


def fit_forest(data: FoldedExamples, fit: FitSpec) -> MllibModel | ChunkedForest:
    """Fit a random forest with the configured `bootstrap` sampling and per-node feature subsampling."""
    params = fit.config.effective()
    n_trees = int(params["n_estimators"])
    sizes = [
        min(TREES_PER_GROVE, n_trees - offset)
        for offset in range(0, n_trees, TREES_PER_GROVE)
    ]

    def fit_subforest(index: int) -> MllibModel:
        estimator = RandomForestRegressor(
            numTrees=sizes[index],
            bootstrap=params["bootstrap"],
            subsamplingRate=params["subsample"],
            featureSubsetStrategy=_to_feature_subset_strategy(params["max_features"]),
            **_build_tree_params(data, fit),
        )
        return _fit_for_scoring(
            estimator.setSeed(estimator.getSeed() + (index << 32)),
            _build_training_df(data, fit),
        )

    return (
        fit_subforest(0)
        if len(sizes) == 1
        else ChunkedForest(
            map_concurrently(data.spark, fit_subforest, range(len(sizes))), sizes
        )
    )


def fit_boosting(
    data: FoldedExamples, fit: FitSpec, regression: bool = False
) -> MllibModel:
    """Fit gradient-boosted trees, with early stopping on validation loss if `validation_percent` is set."""
    params = fit.config.effective()
    training_df = _build_training_df(data, fit)
    estimator = (GBTRegressor if regression else GBTClassifier)(
        maxIter=int(params["n_estimators"]),
        stepSize=params["learning_rate"],
        subsamplingRate=params["subsample"],
        featureSubsetStrategy=_to_feature_subset_strategy(params["max_features"]),
        **_build_tree_params(data, fit),
    )
    if estimator.getMaxIter() <= ROUNDS_WITHOUT_CHECKPOINT:
        estimator.setCheckpointInterval(-1)
    if params["validation_percent"]:
        is_validation = (
            seeded_uniform("row_id", data.seed_of(fit.split))
            < params["validation_percent"] / 100
        )
        training_df = training_df.withColumn("_set_aside", is_validation)
        estimator.setParams(
            validationIndicatorCol="_set_aside",
            validationTol=params["validation_tolerance"],
        )
    return _fit_for_scoring(estimator, training_df)


def fit_network(data: FoldedExamples, fit: FitSpec) -> MllibModel:
    """Fit a multilayer perceptron with sigmoid `hidden_layers`."""
    params = fit.config.effective()
    layers = [
        data.training_sets[fit.split].width,
        *map(int, params["hidden_layers"]),
        2,
    ]
    estimator = MultilayerPerceptronClassifier(
        layers=layers,
        maxIter=int(params["max_iter"]),
        blockSize=1024,
        seed=data.seed_of(fit.split),
        **_COLUMN_PARAMS,
    )
    return _fit_for_scoring(estimator, _build_training_df(data, fit))


def fit_estimator(estimator: Estimator, rows: DataFrame) -> MllibModel:
    """Fit a copy of any MLlib classifier or regressor on a DataFrame with `features` and `label` columns."""
    estimator_copy = estimator.copy().setParams(**_COLUMN_PARAMS)
    return _fit_for_scoring(
        estimator_copy, rows.withColumn("_vector", array_to_vector("features"))
    )


def fit_svm(data: FoldedExamples, fit: FitSpec) -> ArrayModel:
    """Fit a support-vector classifier with a linear `kernel` or an approximate RBF or polynomial one."""
    params = fit.config.effective()
    summary = data.training_sets[fit.split]
    estimator = LinearSVC(
        maxIter=int(params["max_iter"]), **_build_regularization_params(data, fit)
    )
    if params["kernel"] == "linear":
        return _to_linear_model(estimator.fit(_build_training_df(data, fit)))
    feature_map = random_features(params, summary.width, data.seed_of(fit.split))
    mapped_features = map_matrix(feature_map.apply, "features", "array<double>")
    vectors_df = data.training_rows(fit.split).select(
        "label", array_to_vector(mapped_features).alias("_vector")
    )
    return KernelMachine(
        feature_map,
        _to_linear_model(estimator.fit(_add_class_weights(vectors_df, data, fit))),
    )


def fit_wide_logistic(data: FoldedExamples, fit: FitSpec) -> LinearModel:
    """Fit logistic regression with MLlib's quasi-Newton solver, for data with too many features for a full Hessian."""
    l1_ratio = fit.config.params.get("l1_ratio") or 0.0
    estimator = LogisticRegression(
        elasticNetParam=l1_ratio, tol=1e-8, **_build_regularization_params(data, fit)
    )
    return _to_linear_model(estimator.fit(_build_training_df(data, fit)))


def _build_training_df(data: FoldedExamples, fit: FitSpec) -> DataFrame:
    return _add_class_weights(data.training_vectors(fit.split), data, fit)


def _add_class_weights(
    rows: DataFrame, data: FoldedExamples, fit: FitSpec
) -> DataFrame:
    weights = data.training_sets[fit.split].class_weights(
        fit.config.params.get("class_weight")
    )
    negative_weight, positive_weight = map(double_sql, weights)
    return rows.withColumn(
        "_weight", expr(f"if(label = 1, {positive_weight}, {negative_weight})")
    )


def _build_tree_params(data: FoldedExamples, fit: FitSpec) -> dict:
    params = fit.config.effective()
    min_leaf_size = params["min_samples_leaf"]
    return _COLUMN_PARAMS | {
        "weightCol": "_weight",
        "maxDepth": int(params["max_depth"]),
        "minInstancesPerNode": math.ceil(
            min_leaf_size * data.training_sets[fit.split].n_rows
            if min_leaf_size < 1
            else min_leaf_size
        ),
        "minWeightFractionPerNode": params["min_weight_fraction_leaf"],
        "maxBins": int(params["max_bins"]),
        "seed": data.seed_of(fit.split),
    }


def _build_regularization_params(data: FoldedExamples, fit: FitSpec) -> dict:
    """Convert `C` to MLlib params. MLlib regularizes the weighted mean loss, whereas `C` scales the weighted sum."""
    params = fit.config.effective()
    reg_strength = 1 / (
        params["C"] * data.training_sets[fit.split].total_weight(params["class_weight"])
    )
    return _COLUMN_PARAMS | {
        "weightCol": "_weight",
        "regParam": reg_strength,
        "standardization": False,
    }


def _fit_for_scoring(estimator: Estimator, training_df: DataFrame) -> MllibModel:
    """Fit the estimator and configure the model to output only the `_score` column."""
    model = estimator.fit(training_df)
    if model.hasParam("probabilityCol"):
        return MllibModel(
            model.setProbabilityCol("_score")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
    return MllibModel(model.setPredictionCol("_score"))


def _to_linear_model(model: Transformer) -> LinearModel:
    return LinearModel(model.intercept, model.coefficients.toArray())


def _to_feature_subset_strategy(max_features: str | float | None) -> str:
    """Convert `max_features` to MLlib's format: a strategy name, an integer count or a decimal fraction."""
    return "all" if max_features is None else str(max_features)
