"""Build portfolios from benchmark results by scoring, deduplicating and diversifying configurations.

Results have one row per configuration (`model`, `param_index`), `dataset_id` and split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    desc,
    lit,
    log,
    md5,
    row_number,
    stddev_samp,
    substring,
)

from foldwise.functions.columns import ColumnOrName, aliased
from foldwise.functions.missing import is_finite
from foldwise.functions.numeric import round_for_comparison
from foldwise.operators.experiments.translation import (
    CONFIG_KEY_COLUMNS,
    PARAMETER_COLUMNS,
)
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import first_per_group, top_k
from foldwise.operators.relational.quantiles import (
    box_plot_statistics,
    quantile_columns,
    quantiles,
)
from foldwise.operators.relational.reshape import deduplicate_by_key
from foldwise.operators.tables.scaling import fit_minmax_scaler
from foldwise.runtime import materialize

# Weights of the three portfolio scores.
COMPOSITE_WEIGHTS = {"mean": 0.7, "stability": 0.3}
COVERAGE_WEIGHTS = {"mean": 0.6, "median": 0.4, "stddev": -0.8, "log_datasets": 0.03}
VOLATILITY_PENALTY = 0.15


def dataset_means(results: DataFrame, metric: str) -> DataFrame:
    """Average the finite `metric` values for each configuration and dataset, as `value`."""
    return (
        results.filter(is_finite(metric))
        .groupBy(*CONFIG_KEY_COLUMNS, "dataset_id")
        .agg(avg(metric).alias("value"))
    )


def composite_scores(results: DataFrame, metric: str) -> DataFrame:
    """Score by high `mean` and low coefficient of variation `cv`, each min-max scaled over all configurations."""
    moments = (
        results.filter(is_finite(metric))
        .groupBy(*CONFIG_KEY_COLUMNS)
        .agg(
            *aliased(
                n_evaluations=count("*"), mean=avg(metric), stddev=stddev_samp(metric)
            )
        )
        .filter((col("n_evaluations") >= 2) & (col("mean") > 0))
    )
    scores = materialize(moments.withColumn("cv", col("stddev") / col("mean")))
    scaler = fit_minmax_scaler(scores, ["mean", "cv"])
    components = {"mean": scaler.scaled("mean"), "stability": 1 - scaler.scaled("cv")}
    return scores.withColumn(
        "score",
        sum(weight * components[name] for name, weight in COMPOSITE_WEIGHTS.items()),
    )


def coverage_scores(results: DataFrame, metric: str) -> DataFrame:
    """Score configurations, rewarding consistently good results across many datasets.

    A configuration evaluated on only one dataset has no standard deviation, so its model's median is imputed.
    """
    means = materialize(dataset_means(results, metric))
    stats = materialize(
        box_plot_statistics(means, CONFIG_KEY_COLUMNS, "value").withColumnRenamed(
            "n_values", "n_datasets"
        )
    )
    median_stddevs = quantiles(stats, ["model"], "stddev", [0.5]).select(
        "model", *quantile_columns("typical_stddev")
    )
    components = {
        "mean": col("mean"),
        "median": col("median"),
        "stddev": coalesce("stddev", "typical_stddev", lit(0.0)),
        "log_datasets": log("n_datasets"),
    }
    score = sum(weight * components[name] for name, weight in COVERAGE_WEIGHTS.items())
    return join_lookup(stats, median_stddevs, ["model"]).select(
        *CONFIG_KEY_COLUMNS, "n_datasets", "mean", score.alias("score")
    )


def breadth_scores(results: DataFrame, metric: str) -> DataFrame:
    """Compute each configuration's `n_datasets`, `mean` across them, and `behaviour`, a score vector fingerprint.

    The fingerprint is a 120-bit sum of digests, which avoids collecting a list of each configuration's datasets.
    """
    digest = md5(concat_ws(":", "dataset_id", round_for_comparison("value")))
    digest_halves = (
        conv(substring(digest, start, 15), 16, 10).cast("decimal(20)")
        for start in (1, 16)
    )
    fingerprint = concat_ws(":", *map(F.sum, digest_halves))
    aggregates = aliased(
        n_datasets=count("*"), mean=avg("value"), behaviour=fingerprint
    )
    return dataset_means(results, metric).groupBy(*CONFIG_KEY_COLUMNS).agg(*aggregates)


def volatility_score(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean minus a penalty on the sample standard deviation."""
    return avg(value) - VOLATILITY_PENALTY * coalesce(stddev_samp(value), lit(0.0))


def attach_params(ranking: DataFrame, params: DataFrame) -> DataFrame:
    """Left join parameter columns to ranked configurations, adding `has_params`, which is false if unmatched."""
    unique_params = deduplicate_by_key(
        params, CONFIG_KEY_COLUMNS, PARAMETER_COLUMNS
    ).withColumn("has_params", lit(True))
    return ranking.join(unique_params, list(CONFIG_KEY_COLUMNS), "left").fillna(
        False, ["has_params"]
    )


def deduplicate_configs(configs: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Deduplicate configurations by model and parameter columns, keeping the first by `order`."""
    return first_per_group(configs, ["model", *PARAMETER_COLUMNS], order)


def apply_group_quotas(
    configs: DataFrame,
    group: str,
    order: Sequence[ColumnOrName],
    quota: Column,
    max_quota: int,
) -> DataFrame:
    """Return the top `quota` rows of each group, with their `position` within the group."""
    return top_k(configs, [group], order, max_quota).filter(col("position") <= quota)


def select_with_group_minimums(
    configs: DataFrame,
    group: str,
    order: Sequence[ColumnOrName],
    minimum: int,
    total: int,
) -> DataFrame:
    """Select the top `minimum` rows of every group, then fill up to `total` with the best remaining rows.

    `reason` is "minimum" or "fill", and `position` is the rank by `order`, which must have no ties.
    """
    guaranteed = top_k(configs, [group], order, minimum).withColumn(
        "reason", lit("minimum")
    )
    # Every row ranked above a fill row is also selected, so fill rows are always in the overall top `total`.
    fill_candidates = top_k(configs, [], order, total).withColumn("reason", lit("fill"))
    candidates = (
        guaranteed.union(fill_candidates)
        .groupBy(*configs.columns)
        .agg(F.max("reason").alias("reason"))
    )
    selection_rank = row_number().over(Window.orderBy(desc("reason"), *order))
    return (
        candidates.withColumn("position", selection_rank)
        .filter((col("reason") == "minimum") | (col("position") <= total))
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )
