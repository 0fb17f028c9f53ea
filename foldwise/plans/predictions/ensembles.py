"""Jobs that build ensembles from each dataset's stored predictions without refitting the base models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_values, when

from foldwise.functions.missing import is_finite
from foldwise.operators.evaluation import blending, voting
from foldwise.operators.relational.reshape import deduplicate_by_key
from foldwise.operators.search import stacking
from foldwise.operators.tables.sampling import HOLDOUT
from foldwise.plans import inputs
from foldwise.sources.tables import load_table

HOLDOUT_FOLD = 0


def vote_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each dataset's top five models by soft and hard voting, both weighted and unweighted."""
    return voting.vote_of_best(
        inputs.load_out_of_fold_scores(spark, data_dir), ["dataset"]
    )


def vote_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine differently calibrated models by rank averaging their scores."""
    valid_scores = load_table(spark, data_dir, "oof_scores").filter(is_finite("score"))
    return voting.rank_vote(
        deduplicate_by_key(valid_scores, ["model", "row_id"], ["dataset", "score"]),
        ["dataset"],
    )


def blend_least_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from blending each dataset's best model with the least correlated high-scoring model."""
    return blending.least_correlated_blend(
        _load_common_samples(spark, data_dir), ["dataset"]
    )


def ensemble_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select an ensemble of up to five models per dataset, based on log loss and diversity."""
    return blending.greedy_ensemble(_load_common_samples(spark, data_dir), "dataset")


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample out of fold with a logistic regression meta-learner trained on all base model scores."""
    samples = _load_common_samples(spark, data_dir, "fold").withColumns(
        {"task": col("dataset"), "features": map_values("scores")}
    )
    return stacking.cross_fitted_stack(samples).toDF(
        "dataset", "row_id", "fold", "label", "probability"
    )


def choose_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best single model, a five-model average and four stacking models on one holdout fold."""
    fold = when(col("fold") == HOLDOUT_FOLD, HOLDOUT).otherwise(0)
    samples = _load_common_samples(spark, data_dir, "fold").withColumns(
        {"task": col("dataset"), "fold": fold}
    )
    validator = stacking.meta_validator(stacking.with_best_members(samples))
    return stacking.compare_combiners(validator).withColumnRenamed("task", "dataset")


def _load_common_samples(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return blending.common_cases(
        inputs.load_valid_scores(spark, data_dir),
        "dataset",
        ["row_id", "label", *extra_columns],
    )
