"""Convergence of hyperparameter searches across trials. Study sizes may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    sequence,
    when,
)

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import round_for_comparison, integer_divide
from foldwise.operators.experiments.trials import RUN_ORDER, STUDY_KEY_COLUMNS
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import first_per_group, ordered_scan
from foldwise.operators.relational.quantiles import box_plot_statistics
from foldwise.runtime import materialize

TRIALS_PER_STRETCH = 50_000


@dataclass(frozen=True)
class ConvergenceRules:
    """Thresholds for a large gain and for three convergence criteria on the best score."""

    big_gain: float = 0.01
    small_gain: float = 0.001
    patience: int = 10
    plateau_steps: int = 9
    share_of_best: float = 0.999


def with_running_best(
    trials: DataFrame, study_keys: Sequence[str] = STUDY_KEY_COLUMNS
) -> DataFrame:
    """Add each trial's 1-based `iteration` within its study, the study's `n_trials`, and `best_so_far`."""
    scanned = ordered_scan(
        trials, study_keys, RUN_ORDER, maxima={"best_so_far": col("score")}
    )
    return scanned.withColumnsRenamed(
        {"position": "iteration", "group_rows": "n_trials"}
    )


def get_improving_trials(
    trials: DataFrame, study_keys: Sequence[str] = STUDY_KEY_COLUMNS
) -> DataFrame:
    """Return the trials that score higher than all earlier trials in their study, with their `iteration`."""
    at_running_best = with_running_best(trials, study_keys).filter(
        col("score") == col("best_so_far")
    )
    return first_per_group(at_running_best, [*study_keys, "score"], ["iteration"])


def mean_progress(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and median running best per iteration, over the group's studies that reach it."""
    progress = materialize(
        with_running_best(trials).select(*by, "iteration", "best_so_far")
    )
    column_renames = {
        "n_values": "n_studies",
        "mean": "mean_best",
        "median": "median_best",
    }
    stats = box_plot_statistics(progress, [*by, "iteration"], "best_so_far")
    return stats.withColumnsRenamed(column_renames).select(
        *by, "iteration", *column_renames.values()
    )


def find_convergence_points(
    trials: DataFrame, rules: ConvergenceRules = ConvergenceRules()
) -> DataFrame:
    """Count each study's new best scores and large gains, and find its convergence iteration under each rule.

    `patience_at` is the first iteration that the next `patience` trials improve on by less than `small_gain`,
    `plateau_at` the first followed by `plateau_steps` small steps, and `ratio_at` the first close to the final best.
    """
    progress = materialize(
        with_running_best(trials).select(
            *STUDY_KEY_COLUMNS, "iteration", "n_trials", "best_so_far"
        )
    )
    final_scores = progress.groupBy(*STUDY_KEY_COLUMNS).agg(
        F.max("best_so_far").alias("best_score")
    )
    iteration = col("iteration")
    best = col("best_so_far")

    # The rules need a few preceding trials, so each chunk of a study overlaps the end of the previous chunk.
    lookback = max(rules.patience, rules.plateau_steps)
    primary_chunk_id = integer_divide(iteration, TRIALS_PER_STRETCH)
    chunk_ids = sequence(
        primary_chunk_id, integer_divide(iteration + lookback, TRIALS_PER_STRETCH)
    )
    chunk_window = Window.partitionBy(*STUDY_KEY_COLUMNS, "stretch").orderBy(
        "iteration"
    )
    steps = (
        join_lookup(progress, final_scores, STUDY_KEY_COLUMNS)
        .withColumn("stretch", explode(chunk_ids))
        .withColumn(
            "step", round_for_comparison(best - lag(best, 1, 0.0).over(chunk_window))
        )
        .withColumn(
            "recent_gain",
            round_for_comparison(best - lag(best, rules.patience).over(chunk_window)),
        )
        .withColumn(
            "largest_step",
            F.max("step").over(chunk_window.rowsBetween(1 - rules.plateau_steps, 0)),
        )
        .filter(col("stretch") == primary_chunk_id)
    )

    def first_iteration_where(condition: Column) -> Column:
        return F.min(when(condition, iteration))

    is_big_gain = col("step") > rules.big_gain
    patience_end = first_iteration_where(col("recent_gain") < rules.small_gain)
    plateau_end = first_iteration_where(
        (iteration > rules.plateau_steps) & (col("largest_step") < rules.small_gain)
    )
    return steps.groupBy(*STUDY_KEY_COLUMNS).agg(
        *aliased(
            n_trials=count("*"),
            best_score=F.max(best),
            n_records=count_if((iteration == 1) | (col("step") > 0)),
            n_big_gains=count_if(is_big_gain),
            last_big_gain=F.max(when(is_big_gain, iteration)),
            patience_at=coalesce(patience_end - rules.patience, count("*")),
            plateau_at=plateau_end - rules.plateau_steps,
            ratio_at=first_iteration_where(
                round_for_comparison(best - rules.share_of_best * col("best_score"))
                >= 0
            ),
        )
    )
