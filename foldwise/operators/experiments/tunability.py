"""Measure tuning gains over defaults (Probst, Boulesteix and Bischl, 2019) and the effect of data size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import mean_ignore_nulls, round_for_comparison
from foldwise.operators.experiments.defaults import shared_default
from foldwise.operators.experiments.trials import (
    SEARCH_METHODS,
    STUDY_KEY_COLUMNS,
    UNTUNED_METHOD,
    best_scores,
)
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.quantiles import box_plot_statistics
from foldwise.operators.relational.reshape import pivot_values
from foldwise.runtime import materialize

MIN_WINNING_GAIN = 0.001
FULL_DATA = 100


def tunability(
    trials: DataFrame,
    defaults: DataFrame,
    study_columns: Sequence[str] = STUDY_KEY_COLUMNS,
) -> DataFrame:
    """Join each study's `best_score` to its `shared_default` score and add the difference as `tunability`."""
    join_keys = [name for name in study_columns if name in defaults.columns]
    gain = round_for_comparison(col("best_score") - col("default_score"))
    return (
        best_scores(trials, study_columns)
        .join(defaults, join_keys)
        .withColumn("tunability", gain)
    )


def gaps_to_default(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return non-default trials with their `gap` and `gap_pct` to the shared default; positive is better."""
    gap = col("score") - col("default_score")
    return (
        join_lookup(trials, shared_default(trials, by), [*by, "dataset"], "inner")
        .filter(col("config_id") != col("default_config_id"))
        .withColumns({"gap": gap, "gap_pct": try_divide(100 * gap, "default_score")})
    )


def method_comparison(trials: DataFrame) -> DataFrame:
    """Compare untuned, shared default, random and Bayesian search scores and gains per dataset and model."""
    key_columns = ["dataset", "model"]
    shared_defaults = shared_default(
        trials.filter(col("method") == "random"), ["model"]
    )
    method_scores = trials.groupBy(*key_columns).agg(
        *aliased(
            untuned=avg(_method_score(UNTUNED_METHOD)),
            best_random=F.max(_method_score("random")),
            best_bayes=F.max(_method_score("bayes")),
        )
    )
    untuned = col("untuned")
    best_random = col("best_random")
    best_bayes = col("best_bayes")
    return method_scores.join(shared_defaults, key_columns, "left").select(
        *key_columns,
        untuned,
        col("default_score").alias("shared"),
        best_random,
        best_bayes,
        *aliased(
            shared_gain=col("default_score") - untuned,
            random_gain=best_random - untuned,
            bayes_gain=best_bayes - untuned,
            bayes_vs_random_pct=try_divide(
                100 * (best_bayes - best_random), best_random
            ),
        ),
    )


def win_rates(
    trials: DataFrame,
    methods: Sequence[str] = SEARCH_METHODS,
    epsilon: float = MIN_WINNING_GAIN,
) -> DataFrame:
    """Summarize the best trial's gain over the untuned baseline across datasets, per model and method.

    `win_pct` is the percentage of datasets on which the gain exceeds `epsilon`.
    """
    method_scores = trials.groupBy("dataset", "model", "method").agg(
        *aliased(best=F.max("score"), untuned=avg(_method_score(UNTUNED_METHOD)))
    )
    gain = col("best") - F.max("untuned").over(Window.partitionBy("dataset", "model"))
    gains = (
        method_scores.withColumn("gain", gain)
        .filter(col("method").isin(*methods))
        .dropna(subset="gain")
    )
    win_pct = (
        100 * count_if(round_for_comparison("gain") > epsilon) / count("*")
    ).alias("win_pct")
    column_renames = {
        "n_values": "n_datasets",
        "mean": "mean_gain",
        "median": "median_gain",
        "stddev": "stddev_gain",
    }
    gain_stats = box_plot_statistics(
        materialize(gains), ["model", "method"], "gain", win_pct
    )
    return gain_stats.withColumnsRenamed(column_renames).select(
        "model", "method", *column_renames.values(), "win_pct"
    )


def best_by_fraction(
    trials: DataFrame, by: Sequence[str], fractions: Sequence[int]
) -> DataFrame:
    """Pivot best scores by data percentage, adding their ratios to the full-data score and the mean score."""
    pivot_columns = {
        fraction: f"best_{fraction}" for fraction in [*fractions, FULL_DATA]
    }
    pivoted_df = pivot_values(trials, by, "fraction", pivot_columns, F.max("score"))
    ratios = {
        f"ratio_{fraction}": try_divide(
            pivot_columns[fraction], pivot_columns[FULL_DATA]
        )
        for fraction in fractions
    }
    return pivoted_df.dropna(
        "all", subset=[pivot_columns[fraction] for fraction in fractions]
    ).withColumns(
        {**ratios, "row_mean": mean_ignore_nulls(*map(col, pivot_columns.values()))}
    )


def _method_score(method: str) -> Column:
    return when(col("method") == method, col("score"))
