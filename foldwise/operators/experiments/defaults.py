"""Select an algorithm's default configuration: the one that performs best across datasets."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, desc, get, lit, when

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import (
    population_stddev,
    ratio_or_zero,
    round_for_comparison,
)
from foldwise.functions.params import is_parseable
from foldwise.operators.experiments.trials import best_first_order, explode_params
from foldwise.operators.relational.joins import Lookup, join_lookup
from foldwise.operators.relational.ordering import first_per_group
from foldwise.operators.relational.quantiles import quantiles
from foldwise.operators.relational.reshape import melt, union_all
from foldwise.runtime import materialize

Aggregate = Callable[[Column], Column]


def config_scores(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean trial `score` for each configuration and dataset."""
    return trials.groupBy(*by, "dataset", "config_id").agg(avg("score").alias("score"))


def shared_default(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select each group's configuration with the best mean across datasets, breaking ties by smallest id.

    Returns one row per dataset on which it has a score, with `default_config_id` and `default_score`.
    """
    scores = materialize(config_scores(trials, by))
    means = scores.groupBy(*by, "config_id").agg(avg("score").alias("mean"))
    defaults = first_per_group(
        means, by, [round_for_comparison("mean").desc(), "config_id"]
    )
    return join_lookup(scores, defaults, [*by, "config_id"], "left_semi").select(
        *by,
        "dataset",
        *aliased(default_config_id=col("config_id"), default_score=col("score"))
    )


def best_defaults(
    trials: DataFrame,
    by: Sequence[str],
    custom_rules: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Select each group's best configuration under every `rule` for aggregating scores across datasets.

    The rules are mean, worst, best, spread (the only one where lower is better), robust (mean minus standard
    deviation), zscore (mean of scores standardized per dataset) and shared (mean, among configurations
    scored on all datasets). `custom_rules` adds functions that map the score column to an aggregate, which may
    be a pandas aggregate UDF.
    """
    scores = materialize(config_scores(trials, by))
    score = col("score")
    config_keys = [*by, "config_id"]
    mean = avg(score)
    stddev = population_stddev(score)
    dataset_stats = Lookup.of(
        scores.groupBy(*by, "dataset").agg(*aliased(centre=mean, scale=stddev))
    )
    dataset_counts = dataset_stats.table.groupBy(*by).agg(
        count("*").alias("all_datasets")
    )
    rules = {
        "mean": mean,
        "worst": F.min(score),
        "best": F.max(score),
        "spread": stddev,
        "robust": mean - stddev,
        "zscore": avg(ratio_or_zero(score - col("centre"), "scale")),
        "shared": when(count("*") == F.max("all_datasets"), mean),
    }
    config_stats = (
        join_lookup(dataset_stats.attach(scores, [*by, "dataset"]), dataset_counts, by)
        .groupBy(*config_keys)
        .agg(*aliased(n_datasets=count("*"), **rules))
    )
    rule_results = [
        melt(config_stats, [*config_keys, "n_datasets"], list(rules), name="rule")
    ]
    for name, aggregate in (custom_rules or {}).items():
        # A pandas aggregate UDF cannot share a `groupBy` with built-in aggregates.
        custom_result = scores.groupBy(*config_keys).agg(
            aggregate(score).alias("value")
        )
        rule_results.append(
            custom_result.join(
                config_stats.select(*config_keys, "n_datasets"), config_keys
            ).withColumn("rule", lit(name))
        )
    sort_key = when(col("rule") == "spread", -col("value")).otherwise(col("value"))
    candidates = union_all(rule_results).dropna(subset="value")
    best = first_per_group(
        candidates, [*by, "rule"], [round_for_comparison(sort_key).desc(), "config_id"]
    )
    return best.select(*by, "rule", "config_id", "value", "n_datasets")


def consensus_params(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a default configuration from each dataset's best trial, with one row per parameter.

    Numeric parameters use the median, truncated if all values are integers. Other parameters use the mode,
    with None counted as a value; ties prefer numbers, then the smaller value.
    """
    best_trials = first_per_group(
        trials.where(is_parseable("params")), [*by, "dataset"], best_first_order()
    )
    keys = [*by, "param"]
    number = col("number_value")
    text = (
        when(col("kind") == "none", "None")
        .otherwise(col("text_value"))
        .alias("text_value")
    )
    value_counts = materialize(
        explode_params(best_trials, by).groupBy(*keys, number, text).count()
    )

    param_stats = value_counts.groupBy(*keys).agg(
        *aliased(
            n_winners=F.sum("count"),
            all_numbers=bool_and(number.isNotNull()),
            all_whole=bool_and(number % 1 == 0),
        )
    )
    modes = first_per_group(
        value_counts, keys, [desc("count"), number.asc_nulls_last(), "text_value"]
    )
    medians = quantiles(value_counts, keys, "number_value", [0.5], weight="count")
    median = get("quantiles", 0)
    adjusted_median = when(col("all_whole"), median - median % 1).otherwise(median)
    consensus_number = (
        when(col("all_numbers"), adjusted_median)
        .otherwise(number)
        .alias("number_value")
    )
    return (
        param_stats.join(modes, keys)
        .join(medians, keys, "left")
        .select(*keys, "n_winners", consensus_number, "text_value")
    )
