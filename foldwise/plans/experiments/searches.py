"""Jobs that rank trials, analyse convergence and compare search methods in a tuning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.operators.experiments import convergence, significance
from foldwise.operators.experiments.distributions import (
    ScoreDistribution,
    within_fold_sensitivity,
)
from foldwise.operators.experiments.trials import (
    RUN_ORDER,
    SEARCH_METHODS,
    STUDY_KEY_COLUMNS,
    best_first_order,
    best_scores,
    explode_fold_scores,
    rank_by_fold_scores,
)
from foldwise.operators.relational.ordering import top_k
from foldwise.operators.relational.reshape import deduplicate_by_key, union_tagged
from foldwise.plans import inputs
from foldwise.runtime import materialize
from foldwise.sources.outputs import JobOutput
from foldwise.sources.result_files import read_trial_logs
from foldwise.sources.tables import load_table


def union_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trial log with the search result files, tagging each row with its `origin`."""
    common_columns = ["dataset", "model", "method", "state", "score", "fit_time"]
    log_trials_df = deduplicate_by_key(
        load_table(spark, data_dir, "trials"), RUN_ORDER, [*common_columns, "fraction"]
    )
    file_trials_df = read_trial_logs(
        load_table(spark, data_dir, "result_files")
    ).trials.drop("fields")
    return union_tagged({"log": log_trials_df, "file": file_trials_df}, "origin")


def top_trials(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` highest-scoring trials per study."""
    top_trials_df = top_k(
        inputs.trials(spark, data_dir), STUDY_KEY_COLUMNS, best_first_order(), k
    )
    return top_trials_df.select(
        *STUDY_KEY_COLUMNS, "position", "trial_id", "config_id", "score"
    )


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top five trials by mean fold score and by two metrics that penalize fold variability."""
    return rank_by_fold_scores(_load_fold_scores(spark, data_dir)).select(
        *STUDY_KEY_COLUMNS, "rule", "position", "trial_id", "value"
    )


def unpivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold scores of all completed trials in long format."""
    return explode_fold_scores(
        _load_fold_scores(spark, data_dir), ["trial_id", *STUDY_KEY_COLUMNS]
    )


def fold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much scores vary across configurations within a fold, per study."""
    return within_fold_sensitivity(
        _load_fold_scores(spark, data_dir), STUDY_KEY_COLUMNS
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram and a density estimate of trial scores for each algorithm and search method."""
    group_columns = ["model", "method"]
    distribution = ScoreDistribution(
        inputs.full_data_trials(spark, data_dir), group_columns
    )
    curves_df = union_tagged(
        {"histogram": distribution.histogram(), "density": distribution.density()},
        "kind",
    )
    return curves_df.select(*group_columns, "kind", "point", "x", "n_scores", "density")


def running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial with its iteration number and the running best score in its study."""
    progress_df = convergence.with_running_best(inputs.trials(spark, data_dir))
    return progress_df.select(
        *STUDY_KEY_COLUMNS, "iteration", "trial_id", "score", "best_so_far"
    )


def improvement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials that improved their study's running best score."""
    return convergence.get_improving_trials(inputs.trials(spark, data_dir)).select(
        *STUDY_KEY_COLUMNS, "iteration", "trial_id", "score"
    )


def convergence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running best score by number of trials, averaged over datasets."""
    return convergence.mean_progress(
        inputs.trials(spark, data_dir), ["model", "method", "fraction"]
    )


def search_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trials each search needed, based on when its best score improved and converged."""
    return convergence.find_convergence_points(inputs.trials(spark, data_dir))


def wilcoxon_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test per dataset and algorithm on Bayesian and random trials paired in run order."""
    group_columns = ["dataset", "model"]
    differences_df = significance.paired_differences(
        inputs.full_data_trials(spark, data_dir), group_columns, "bayes", "random"
    )
    return significance.signed_rank_test(differences_df, group_columns).drop("p_less")


def friedman_methods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the three search methods' mean ranks across datasets and run a Friedman test per algorithm.

    Writes each method's result and rank per dataset as CSV, for use in a critical-difference diagram.
    """
    search_trials_df = inputs.full_data_trials(spark, data_dir).filter(
        col("method").isin(*SEARCH_METHODS)
    )
    best_scores_df = best_scores(search_trials_df, ["model", "dataset", "method"]).drop(
        "n_trials"
    )
    ranked_df = materialize(
        significance.rank_complete_blocks(
            best_scores_df, ["model", "dataset"], "best_score", len(SEARCH_METHODS)
        )
    )
    JobOutput(spark, output_dir, "friedman_methods").table(ranked_df, "results", "csv")
    return significance.friedman_test(ranked_df, ["model"], "method").withColumnRenamed(
        "n_blocks", "n_datasets"
    )


def _load_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    completed_df = load_table(spark, data_dir, "trials").filter(
        col("state") == "COMPLETE"
    )
    return deduplicate_by_key(
        completed_df, RUN_ORDER, [*STUDY_KEY_COLUMNS, "fold_scores"]
    )
