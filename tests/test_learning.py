"""Properties that every learner must have: no data leakage, reproducible results, and failure isolation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hypot,
    lit,
    pmod,
    when,
)
from pytest import approx

from foldwise.operators.features.clusters import fit_clusters
from foldwise.operators.features.elimination import (
    eliminate_backward,
    fit_hybrid_selection,
)
from foldwise.operators.features.explanation import shapley_contributions
from foldwise.operators.features.model_imputation import fit_model_imputer
from foldwise.operators.learning import examples, families, linear, mllib
from foldwise.operators.learning.bagging import bootstrap_samples
from foldwise.operators.learning.configs import CUSTOM_FAMILY, Config
from foldwise.operators.learning.examples import Examples, FeatureLayout, fit_layout
from foldwise.operators.learning.fitting import fit_models
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
)
from foldwise.operators.tables.sampling import fold_from_key, fold_from_position
from foldwise.runtime import together
from tests.support import brute_force
from tests.support.frames import rows

LAYOUT = FeatureLayout(["a", "b", "c"])
FEATURES = np.random.default_rng(5).normal(size=(300, 3))
LABELS = (
    FEATURES @ [2, -1, 0] + np.random.default_rng(6).logistic(size=300) > 0
).astype(int)
STANDARDIZED = brute_force.standardize(FEATURES, FEATURES)[0]


@pytest.fixture(scope="module")
def table(spark):
    columns = {
        "row_id": np.arange(300),
        "label": LABELS,
        "kind": np.where(FEATURES[:, 2] > 0, "up", "down"),
    }
    return spark.createDataFrame(
        pa.table(columns | dict(zip(LAYOUT.numeric, FEATURES.T)))
    )


def fit_and_score(df, config: Config) -> np.ndarray:
    return np.array(
        [
            score
            for *_, score in rows(fit_models(df, LAYOUT, [config], "mean").scores(df))
        ]
    )


def test_fold_models_are_independent_of_held_out_rows_and_row_order(spark, table):
    configs = [
        Config(name, name, {"n_estimators": 3})
        for name in ("logistic", "discriminant", "forest", "boosting")
    ]

    def score_first_row(df):
        data = FoldedExamples(
            Examples.of_table(df, fit_layout(df, LAYOUT.numeric, ["kind"])),
            fold_from_key("row_id", 2),
            "median",
        )
        return rows(
            CachingCrossValidator(data)
            .predict(build_fit_specs(data.validation_splits()[:1], configs))
            .where("row_id = 0")["name", "score"]
        )

    in_same_fold = (col("row_id") % 2 == 0) & (col("row_id") != 0)
    perturbed_df = (
        table.orderBy(desc("b"))
        .repartition(5)
        .withColumns(
            {
                "label": when(col("row_id") % 2 == 0, 1 - col("label")).otherwise(
                    col("label")
                ),
                "a": when(in_same_fold, 1e6).otherwise(col("a")),
                "kind": when(in_same_fold, "sideways").otherwise(col("kind")),
            }
        )
    )
    before, after = together(
        spark, lambda: score_first_row(table), lambda: score_first_row(perturbed_df)
    )
    assert len(before) == len(configs) and before == after


def test_predictions_can_be_stacked_with_non_nullable_input_schema(spark):
    df = spark.range(60).selectExpr("id AS row_id", "int(id > 30) AS label", "id AS x")
    validator = CachingCrossValidator(
        FoldedExamples(
            Examples.of_table(df, FeatureLayout(["x"]), seed=1), fold_from_position(3)
        )
    )
    predictions = validator.cross_validate(
        [Config("bayes", "naive_bayes"), Config("tree", "tree")]
    )
    assert len(predictions.groupBy("row_id", "label").avg("score").collect()) == 60


def test_fit_failures_are_isolated(table):
    fold = when(col("label") == 1, 0).otherwise(fold_from_key("row_id", 2))
    validator = CachingCrossValidator(
        FoldedExamples(Examples.of_table(table, LAYOUT), fold)
    )
    configs = [
        Config("fine", "naive_bayes"),
        Config("odd", "zanith"),
        Config("wrong", "logistic", {"C": 0}),
    ]
    assert rows(
        validator.cross_validate(configs).select("fold", "name").distinct()
    ) == [(1, "fine")]
    errors = {(row.fold, row.name): row.error for row in validator.report().collect()}
    assert (
        errors[0, "fine"] == "the training rows lack a class"
        and errors[1, "wrong"] == "impossible setting C = 0"
    )
    assert errors[1, "odd"] == "unknown family 'zanith'"
    assert eliminate_backward(validator.data, 2) == []


def test_sums_over_many_partitions_are_reduced_on_the_cluster(table, monkeypatch):
    monkeypatch.setattr(examples, "_MAX_CELLS_PER_PARTITION", 45)
    expected = brute_force.sigmoid(
        brute_force.gaussian_log_odds(STANDARDIZED, LABELS, STANDARDIZED)
    )
    assert Examples.of_table(table, LAYOUT).n_partitions == 20
    assert fit_and_score(table, Config("bayes", "naive_bayes")) == approx(expected)


def test_mllib_logistic_fallback_matches_reference_on_wide_tables(table, monkeypatch):
    monkeypatch.setattr(families, "MAX_NEWTON_WIDTH", 2)
    config = Config(
        "wide", "logistic", {"C": 0.1, "l1_ratio": 0.5, "class_weight": "balanced"}
    )
    expected = brute_force.logistic_scores(
        STANDARDIZED, LABELS, STANDARDIZED, c=0.1, l1_ratio=0.5, balanced=True
    )
    assert fit_and_score(table, config) == approx(expected, abs=1e-4)


def test_newton_solver_handles_separable_classes_and_collinear_features(table):
    separable_df = table.withColumns(
        {"label": (col("a") > 0).cast("int"), "b": col("a")}
    )
    scores = fit_and_score(
        separable_df, Config("loose", "logistic", {"C": 1e6, "l1_ratio": 1.0})
    )
    assert ((scores > 0.5) == (FEATURES[:, 0] > 0)).all()


def test_adaboost_matches_explicit_reweighting(table):
    thresholds = np.quantile(FEATURES, np.arange(1, 32) / 32, axis=0)
    split_masks = [
        FEATURES[:, feature] > threshold
        for feature in range(3)
        for threshold in [*thresholds[:, feature], np.inf]
    ]
    weights, weighted_votes, total_alpha = np.ones(300), np.zeros(300), 0.0
    for _ in range(8):
        signed_weights = weights * (2 * LABELS - 1)
        stumps = [
            np.where(
                mask, signed_weights[mask].sum() > 0, signed_weights[~mask].sum() > 0
            )
            for mask in split_masks
        ]
        votes = min(
            stumps,
            key=lambda stump: round(weights @ (stump != LABELS) / weights.sum(), 12),
        )
        odds = weights @ (votes == LABELS) / (weights @ (votes != LABELS))
        weights, weighted_votes = (
            weights * np.where(votes != LABELS, odds, 1),
            weighted_votes + np.log(odds) * votes,
        )
        total_alpha += np.log(odds)
    assert fit_and_score(
        table, Config("stumps", "adaboost", {"n_estimators": 8})
    ) == approx(weighted_votes / total_alpha)


def test_bootstrap_samples_have_expected_size_and_out_of_bag_fraction(spark):
    bags = bootstrap_samples(spark.range(20_000).toDF("row_id"), n_bags=2)
    sizes = rows(bags.groupBy("bag").agg(count("*"), count_distinct("row_id")))
    assert [size[1:] for size in sizes] == [
        approx((20_000, 20_000 * (1 - 1 / np.e)), rel=0.02)
    ] * 2
    assert sizes[0][1:] != sizes[1][1:]


def test_kernel_svms_learn_nonlinear_decision_boundary(table):
    radial_df = table.withColumn("label", (hypot("a", "b") > 1.2).cast("int"))
    configs = [
        Config(kernel, "svm", {"kernel": kernel, "degree": 2})
        for kernel in ("rbf", "poly")
    ]
    scores_pdf = (
        fit_models(radial_df, LAYOUT, configs, "mean")
        .scores(radial_df)
        .join(radial_df, "row_id")
        .toPandas()
    )
    assert [
        brute_force.auc(group.label, group.score) > 0.95
        for _, group in scores_pdf.groupby("name")
    ] == [True, True]


def test_shapley_values_explain_a_tree_against_several_background_rows(table):
    fitted = fit_models(
        table, LAYOUT, [Config("stump", "tree", {"max_depth": 1})], "mean"
    )
    contributions_df = shapley_contributions(
        fitted.models["stump"], fitted.prepare(table), [[-3, 0, 0], [3, 1, 1]]
    )
    for row in contributions_df.collect():
        assert row.contributions == [approx(row.score - row.base_value), 0, 0]


def test_hybrid_selection_uses_pca_when_too_many_features_remain(table):
    selection = fit_hybrid_selection(table, LAYOUT.numeric, max_eliminated=1)
    reduced_pdf = selection.transform(table).drop("row_id", "label", "kind").toPandas()
    assert list(reduced_pdf.columns) == [
        f"component_{n + 1}" for n in range(len(selection.selected))
    ]
    assert np.allclose(reduced_pdf.corr(), np.eye(len(reduced_pdf.columns)))


def test_cluster_count_is_capped_at_distinct_point_count(table):
    clusters = fit_clusters(table.withColumn("a", col("row_id") % 3), ["a"])
    assert clusters.centres.ravel() == approx([-(1.5**0.5), 0, 1.5**0.5])


def test_logistic_solvers_agree_with_class_weight_dict(table, monkeypatch):
    config = Config("tilted", "logistic", {"C": 0.02, "class_weight": {"1": 9}})
    newton_scores = fit_and_score(table, config)
    monkeypatch.setattr(families, "MAX_NEWTON_WIDTH", 2)
    assert fit_and_score(table, config) == approx(newton_scores, abs=1e-4)


def test_convergence_and_param_range_errors_are_recorded_and_isolated(
    table, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_NEWTON_PASSES", 3)
    validator = CachingCrossValidator(
        FoldedExamples(Examples.of_table(table, LAYOUT), fold_from_key("row_id", 2))
    )
    params_by_name = {
        "easy": {"C": 1e-6},
        "slow": {"C": 1e6},
        "huge": {"min_samples_leaf": 3_000_000_000},
    }
    predictions = validator.cross_validate(
        [Config(name, "logistic", params) for name, params in params_by_name.items()]
    )
    assert rows(predictions.select("name").distinct()) == [("easy",)]
    assert (
        "no convergence" in validator.errors()["slow"]
        and "impossible" in validator.errors()["huge"]
    )


def test_clamped_and_ignored_params_are_reported():
    config = Config(
        "deep",
        "boosting",
        {"max_depth": 99, "learning_rate": 3, "n_estimators": 2000, "C": 1},
    )
    assert (
        config.not_honoured() == ["max_depth", "learning_rate", "C"]
        and config.effective()["n_estimators"] == 2000
    )


def test_models_learn_rare_categories_without_overfitting_unique_values(spark):
    df = spark.range(1_800).selectExpr(
        "id AS row_id",
        "string(id % 200) AS employer",
        "string(id) AS ticket",
        "pmod(hash(id % 200), 2) AS label",
    )
    train_df = df.where("row_id < 1400")
    test_df = df.where("row_id >= 1400")
    configs = [Config("logistic", "logistic"), Config("tree", "tree", {"max_depth": 3})]
    fitted = fit_models(
        train_df, fit_layout(train_df, [], ["employer", "ticket"]), configs
    )
    scores_pdf = fitted.scores(test_df).join(test_df, "row_id").toPandas()
    assert [
        brute_force.auc(group.label, group.score) > 0.99
        for _, group in scores_pdf.groupby("name")
    ] == [True, True]


def test_categories_are_one_hot_for_linear_models_and_scalar_for_trees(table):
    layout = fit_layout(table, LAYOUT.numeric, ["kind"])
    data = FoldedExamples(Examples.of_table(table, layout), fold_from_key("row_id", 2))
    views = [data.view_for(Config(family, family)) for family in ("logistic", "forest")]
    assert [
        view.training_sets[data.validation_splits()[0]].width for view in views
    ] == [5, 4]
    assert data.keeping([0, 3]).training_sets[data.final_splits()[0]].width == 3


def test_fold_data_is_unpersisted_after_fitting(spark, table):
    data = FoldedExamples(Examples.of_table(table, LAYOUT), fold_from_key("row_id", 2))
    cached_dfs = [data.training_vectors(split) for split in data.validation_splits()]
    CachingCrossValidator(data).cross_validate(
        [Config("stump", "tree", {"max_depth": 1})]
    )
    assert not any(df.storageLevel.useMemory for df in cached_dfs)


def test_boosting_stops_early_on_noise(table):
    noise_df = table.withColumn("label", pmod(F.hash("row_id"), lit(2)))
    config = Config(
        "boosting", "boosting", {"n_estimators": 60, "validation_percent": 30}
    )
    assert (
        fit_models(noise_df, LAYOUT, [config], "mean")
        .models["boosting"]
        .model.getNumTrees
        < 20
    )


def test_custom_mllib_estimator_is_fitted_like_a_built_in_family(table):
    custom_config = Config(
        "mine",
        CUSTOM_FAMILY,
        learner=LogisticRegression(regParam=1 / 300, standardization=False),
    )
    assert fit_and_score(table, custom_config) == approx(
        brute_force.logistic_scores(STANDARDIZED, LABELS, STANDARDIZED), abs=1e-3
    )


def test_imputer_can_predict_every_category(spark):
    df = spark.range(400).selectExpr(
        "id AS row_id", "double(id % 80) AS x", "concat('v', id % 80) AS kind"
    )
    assert len(fit_model_imputer(df, ["kind"], ["x"]).passes[-1]["kind"].margins) == 80


def test_forest_trained_in_batches_has_requested_tree_count(table, monkeypatch):
    monkeypatch.setattr(mllib, "TREES_PER_GROVE", 2)
    fitted = fit_models(
        table,
        LAYOUT,
        [Config("forest", "forest", {"n_estimators": 5, "max_depth": 2})],
        "mean",
    )
    subforests = [subforest.model for subforest in fitted.models["forest"].groves]
    assert [subforest.getNumTrees for subforest in subforests] == [2, 2, 1]
    assert subforests[0].featureImportances != subforests[1].featureImportances
    assert (
        brute_force.auc(LABELS, [score for *_, score in rows(fitted.scores(table))])
        > 0.8
    )
