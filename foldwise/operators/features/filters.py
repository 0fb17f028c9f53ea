"""Filter-based feature selection using variance, correlation and univariate scores."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sqrt,
    transform,
    try_divide,
    var_samp,
    when,
)

from foldwise.functions.columns import double_array_literal, aliased
from foldwise.functions.missing import finite
from foldwise.functions.numeric import (
    bin_index,
    round_for_comparison,
    has_multiple_values,
)
from foldwise.operators.learning.examples import (
    SINGLE_TASK,
    FeatureLayout,
    iter_task_batches,
)
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import first_per_group
from foldwise.operators.relational.quantiles import equally_spaced_levels, quantiles
from foldwise.operators.tables.scaling import EDGE_DECIMALS
from foldwise.operators.tables.statistics import column_quantiles
from foldwise.runtime import collect_bounded, materialize

MAX_CORRELATION = 0.95
_PAIR_SUMS = ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
# A variance this small relative to its sum of squares is rounding error on a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def feature_redundancy(
    df: DataFrame, max_correlation: float = MAX_CORRELATION, min_variance: float = 0.0
) -> DataFrame:
    """Assign a `verdict` (constant, correlated or kept) to each 1-based `position` in every task's `features`.

    `max_corr` is the highest absolute correlation with an earlier feature (`partner`), computed over rows
    where both are present. A feature can be a partner even if it is dropped itself.
    """
    key_cols = ["task", "position"]
    variance = var_samp("value") * has_multiple_values("value").cast("double")
    stats_df = materialize(
        df.select("task", posexplode("features"))
        .select("task", *aliased(position=col("pos") + 1, value=finite("col")))
        .groupBy(key_cols)
        .agg(*aliased(variance=variance, mean=avg("value")))
    )
    centres = defaultdict(list)
    for task, _, mean in sorted(
        collect_bounded(stats_df.select(*key_cols, "mean"), "features over all tasks")
    ):
        centres[task].append(mean or 0.0)
    max_corr_df = first_per_group(
        _compute_pairwise_correlations(df, dict(centres)),
        key_cols,
        [round_for_comparison("max_corr").desc(), "partner"],
    )
    verdict = (
        when(col("variance").isNull() | (col("variance") <= min_variance), "constant")
        .when(col("max_corr") > max_correlation, "correlated")
        .otherwise("kept")
    )
    return stats_df.join(max_corr_df, key_cols, "left").select(
        *key_cols, "variance", "max_corr", "partner", verdict.alias("verdict")
    )


def uncorrelated_columns(
    df: DataFrame, columns: Sequence[str], max_correlation: float = MAX_CORRELATION
) -> list[str]:
    """Return the numeric columns that `feature_redundancy` marks as kept."""
    features_df = df.select(
        *aliased(task=lit(SINGLE_TASK), features=FeatureLayout(columns).features())
    )
    selected_df = (
        feature_redundancy(features_df, max_correlation)
        .filter(col("verdict") == "kept")
        .select("position")
    )
    return [columns[position - 1] for (position,) in sorted(selected_df.collect())]


def mutual_information(
    cells: DataFrame, by: Sequence[str], n_bins: int = 5
) -> DataFrame:
    """Compute each group's mutual information (`score`, in nats) between class `label` and quantile-binned `value`.

    For a numeric target, pass its `quantile_bin` as the label.
    """
    counts_df = materialize(cells.groupBy(*by, "value", "label").count())
    edges_df = quantiles(
        counts_df, by, "value", equally_spaced_levels(n_bins), weight="count"
    ).select(
        *by,
        transform("quantiles", lambda edge: F.round(edge, EDGE_DECIMALS)).alias(
            "edges"
        ),
    )
    bin_col = bin_index(F.round("value", EDGE_DECIMALS), "edges", n_bins - 1).alias(
        "bin"
    )
    contingency_df = (
        join_lookup(counts_df, edges_df, by)
        .groupBy(*by, bin_col, "label")
        .agg(F.sum("count").cast("double").alias("n"))
    )

    def sum_counts(*cols: str):
        return F.sum("n").over(Window.partitionBy(*by, *cols))

    term = (
        col("n")
        / sum_counts()
        * log(col("n") * sum_counts() / (sum_counts("bin") * sum_counts("label")))
    )
    return (
        contingency_df.withColumn("term", term)
        .groupBy(*by)
        .agg(greatest(F.sum("term"), lit(0.0)).alias("score"))
    )


def quantile_bin(df: DataFrame, name: str, n_bins: int = 5) -> Column:
    """Return a numeric column's quantile bin index, using the same binning as `mutual_information`."""
    (edges,) = column_quantiles(df, [name], equally_spaced_levels(n_bins)).values()
    rounded_edges = transform(
        double_array_literal(edges), lambda edge: F.round(edge, EDGE_DECIMALS)
    )
    return bin_index(F.round(finite(name), EDGE_DECIMALS), rounded_edges, n_bins - 1)


def chi_square_of_sums(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's chi-square `score` for per-class sums of `value` against those expected from class sizes.

    The score is null if any value is negative or all values are 0.
    """
    group_window = Window.partitionBy(*by)
    expected = (
        F.sum("observed").over(group_window) * col("n") / F.sum("n").over(group_window)
    )
    return (
        cells.groupBy(*by, "label")
        .agg(*aliased(observed=F.sum("value"), n=count("*"), lowest=F.min("value")))
        .withColumn("term", try_divide(F.pow(col("observed") - expected, 2), expected))
        .groupBy(*by)
        .agg(when(F.min("lowest") >= 0, F.sum("term")).alias("score"))
    )


def _compute_pairwise_correlations(
    df: DataFrame, centres: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the absolute correlation of each `position` with every earlier `partner`, omitting undefined pairs."""
    schema = "task string, position int, partner int, " + ", ".join(
        f"{name} double" for name in _PAIR_SUMS
    )
    sums_df = (
        df.select("task", "features")
        .mapInArrow(partial(_compute_pairwise_sums, centres), schema)
        .groupBy("task", "position", "partner")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_SUMS))
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = map(col, _PAIR_SUMS)
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    both_vary = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * sum_xx) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * sum_yy
    )
    abs_corr = least(
        F.abs(n * sum_xy - sum_x * sum_y) / sqrt(scaled_var_x * scaled_var_y), lit(1.0)
    )
    return sums_df.filter(both_vary).select(
        "task", "position", "partner", abs_corr.alias("max_corr")
    )


def _compute_pairwise_sums(
    centres: Mapping[str, Sequence[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Use matrix products to compute a partition's sums for each feature pair, over rows where both are present."""
    sums_by_task = defaultdict(float)
    for task, _, features in iter_task_batches(
        batches, {task: len(means) for task, means in centres.items()}
    ):
        present = np.isfinite(features).astype(float)
        centred = np.where(present, features - centres[task], 0.0)
        sum_x = centred.T @ present
        sum_xx = (centred**2).T @ present
        sums_by_task[task] += np.stack(
            [present.T @ present, sum_x, sum_x.T, sum_xx, sum_xx.T, centred.T @ centred]
        )
    for task, sums in sums_by_task.items():
        feature_idx, partner_idx = np.array(
            np.tril_indices(sums.shape[1], -1), dtype=np.int32
        )
        columns = [
            pa.repeat(task, len(feature_idx)),
            feature_idx + 1,
            partner_idx + 1,
            *sums[:, feature_idx, partner_idx],
        ]
        yield pa.record_batch(
            columns, names=["task", "position", "partner", *_PAIR_SUMS]
        )
