"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from foldwise.functions.columns import column, double_sql, double_array_literal, aliased
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import ordered_scan
from foldwise.operators.relational.reshape import join_null_safe
from foldwise.runtime import materialize

QUARTILES = (0.25, 0.5, 0.75)
# Spark's built-in `percentile` buffers a group's values in one task, so only use it for groups up to this size.
MAX_DIRECT_ROWS = 1_000_000
SKETCH_ACCURACY = 2_000


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Sequence[float],
    weight: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, with a `quantiles` array in the order of `levels`.

    `weight` names a column of frequency weights. Pass `largest_group`, an upper bound on the row count of
    any group, to skip the pass that computes group sizes.
    """
    frequency = lit(1).cast("bigint") if weight is None else column(weight)
    values = df.select(
        *by, *aliased(_value=column(value).cast("double"), _times=frequency)
    ).dropna(subset="_value")
    if largest_group is None:
        largest_group = (
            values.groupBy(*by).count().agg(F.max("count")).collect()[0][0] or 0
        )
    if largest_group <= MAX_DIRECT_ROWS:
        percentiles = percentile("_value", double_array_literal(levels), col("_times"))
        return values.groupBy(*by).agg(percentiles.alias("quantiles"))

    if weight is None:
        values = _clip_to_quantile_bounds(values, by, sorted(levels))
    counts_df = values.groupBy(*by, "_value").agg(F.sum("_times").alias("_times"))
    cumulative_df = ordered_scan(
        counts_df, by, ["_value"], sums={"_reached": col("_times")}
    )
    return cumulative_df.groupBy(*by).agg(
        array(*(interpolate_quantile(level, "_reached") for level in levels)).alias(
            "quantiles"
        )
    )


def equally_spaced_levels(n_bins: int) -> list[float]:
    """Return the quantile levels that split a distribution into equal-frequency bins."""
    return [index / n_bins for index in range(1, n_bins)]


def quantile_columns(*names: str) -> list[Column]:
    """Extract the elements of the `quantiles` array as named columns."""
    return [get("quantiles", index).alias(name) for index, name in enumerate(names)]


def box_plot_statistics(
    df: DataFrame, by: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Compute `n_values`, `mean`, `stddev`, `stderr`, `minimum`, `q1`, `median`, `q3` and `maximum` per group.

    `stddev` is the sample standard deviation. Additional `aggregates` are computed in the same pass as the moments.
    """
    value_column = column(value)
    moments_df = df.groupBy(*by).agg(
        *aliased(
            n_values=count(value_column),
            mean=avg(value_column),
            stddev=stddev_samp(value_column),
            stderr=try_divide(stddev_samp(value_column), sqrt(count(value_column))),
            minimum=F.min(value_column),
            maximum=F.max(value_column),
        ),
        *aggregates,
    )
    moments_df = materialize(moments_df)
    quartiles_df = quantiles(
        df,
        by,
        value,
        QUARTILES,
        largest_group=moments_df.agg(F.max("n_values")).first()[0] or 0,
    )
    return join_null_safe(
        moments_df,
        quartiles_df.select(*by, *quantile_columns("q1", "median", "q3")),
        by,
    )


def _clip_to_quantile_bounds(
    values: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Clip values to narrow intervals around the requested quantiles.

    The intervals come from a quantile sketch and are wider than its error bound. Clipping preserves order,
    so the values at the target ranks are unchanged while far fewer distinct values are shuffled.
    """
    margin = 3 / SKETCH_ACCURACY
    bound_levels = [
        min(max(level + sign * margin, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    keyed_df = values.withColumn("_group", struct(*by, lit(0).alias("_all")))
    bounds_df = (
        keyed_df.groupBy("_group").agg(
            percentile_approx(
                "_value", double_array_literal(bound_levels), SKETCH_ACCURACY
            ).alias("_edges"),
            count("*").alias("_rows"),
        )
        # Skip small groups, where the margin would not cover both values needed for interpolation.
        .filter(col("_rows") >= 4 * SKETCH_ACCURACY)
    )
    when_clauses = " ".join(
        f"WHEN _value <= _edges[{lower_index + 1}] THEN greatest(_value, _edges[{lower_index}])"
        for lower_index in range(0, len(bound_levels), 2)
    )
    clipped_value = expr(
        f"CASE WHEN _edges IS NULL THEN _value {when_clauses} ELSE element_at(_edges, -1) END"
    )
    return join_lookup(keyed_df, bounds_df, ["_group"]).select(
        *by, clipped_value.alias("_value"), "_times"
    )


def interpolate_quantile(level: float, reached: str) -> Column:
    """Build an aggregate expression that interpolates `_value` at rank `(n - 1) * level`.

    `reached` names the cumulative count column, and `<reached>_total` holds the group total `n`.
    """
    rank = f"({reached}_total - 1) * {double_sql(level)}"
    lower = f"min(if({reached} > floor({rank}), _value, NULL))"
    upper = f"min(if({reached} > ceil({rank}), _value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")
