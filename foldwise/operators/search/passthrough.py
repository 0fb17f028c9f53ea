"""Passthrough stacking: the meta-model is trained on base model predictions and the original features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from foldwise.functions import metrics
from foldwise.functions.columns import aliased
from foldwise.functions.numeric import dot, sigmoid
from foldwise.operators.learning.configs import Config, FitSpec
from foldwise.operators.learning.examples import FeatureLayout
from foldwise.operators.learning.families import fit_all_or_raise
from foldwise.operators.learning.fitting import FULL_TABLE_SPLIT, FittedModels, refit
from foldwise.operators.learning.linear import LinearModel
from foldwise.operators.search.portfolio import Portfolio, best_first
from foldwise.operators.search.refitting import RefittedFolds
from foldwise.operators.search.stacking import meta_validator
from foldwise.operators.tables.cleaning import SchemaAlignment
from foldwise.operators.tables.imputation import fit_imputer
from foldwise.operators.tables.labels import LabelMapping
from foldwise.operators.tables.sampling import DEFAULT_SEED
from foldwise.operators.tables.scaling import fit_robust_scaler
from foldwise.operators.tables.stages import Chain
from foldwise.runtime import together

META_MODEL_CONFIG = Config("meta", "logistic", {"C": 1.0, "class_weight": "balanced"})


@dataclass(frozen=True)
class PassthroughStack:
    """Base models and a logistic `meta` model whose weights cover the base scores first, then the input features."""

    stages: Chain
    members: FittedModels
    meta: LinearModel
    labels: LabelMapping

    def transform(self, df: DataFrame) -> DataFrame:
        """Return `probability`, `prediction` and the log-odds terms `feature_part` and `model_part` per `row_id`."""
        n_members = len(self.members.models)
        log_odds_terms = aliased(
            feature_part=dot("features", self.meta.weights[n_members:]),
            model_part=dot("scores", self.meta.weights[:n_members])
            + self.meta.intercept,
        )
        return (
            self.members.with_features_and_scores(self.stages.transform(df))
            .select("row_id", *log_odds_terms)
            .withColumn("probability", sigmoid(col("feature_part") + col("model_part")))
            .withColumn("prediction", self.labels.predicted("probability"))
        )


def fit_passthrough_stack(
    df: DataFrame,
    labels: LabelMapping,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    portfolio: Portfolio,
    n_members: int = 5,
    seed: int = DEFAULT_SEED,
) -> tuple[PassthroughStack, DataFrame]:
    """Fit a stack of the entries with the best five-fold balanced accuracy and return it with the leaderboard.

    Each column becomes one feature. Numeric columns are median-imputed and robust-scaled; categorical columns
    are mode-imputed and target-encoded.
    """
    spark = df.sparkSession
    schema = SchemaAlignment.of(df, ["row_id", *numeric_columns, *categorical_columns])

    def fit_preprocessing(train_df: DataFrame) -> tuple[Chain, FeatureLayout]:
        median_imputer = fit_imputer(train_df, numeric_columns).or_zero()
        stages = [
            median_imputer,
            fit_robust_scaler(median_imputer.transform(train_df), numeric_columns),
            fit_imputer(train_df, categorical_columns, "mode"),
        ]
        return Chain(stages), FeatureLayout(
            list(numeric_columns), dict.fromkeys(categorical_columns, ())
        )

    labeled_df = labels.require_binary().transform(df)
    folds = RefittedFolds(
        labeled_df.select(*schema.types, "label"),
        fit_preprocessing,
        standardize=False,
        seed=seed,
    )
    scores = folds.mean_scores(portfolio.runnable, metrics.balanced_accuracy())
    if not scores:
        raise ValueError("No entry of the portfolio could be validated on this table.")
    members = best_first(scores)[:n_members]
    final = folds.final

    def fit_meta_model() -> LinearModel:
        features_df = folds.held_out_features().withColumnRenamed("features", "inputs")
        meta_train_df = folds.member_scores(members).join(features_df, "row_id")
        data = meta_validator(
            meta_train_df.withColumn("features", concat("features", "inputs")), seed
        ).data
        return fit_all_or_raise(data, [FitSpec(FULL_TABLE_SPLIT, META_MODEL_CONFIG)])[0]

    base_models, meta_model = together(
        spark,
        lambda: refit(final.validator.data, final.layout, members),
        fit_meta_model,
    )
    columns = {
        "balanced_accuracy double": scores,
        "is_member boolean": {config: config in members for config in scores},
    }
    stack = PassthroughStack(
        Chain([schema, final.stages]), base_models, meta_model, labels
    )
    return stack, portfolio.tabulate(spark, columns, folds.errors())
