"""Per-group medians and modes that leave out one part at a time, such as a cross-validation fold.

Rows are not replicated per part. Each distinct value in a group is shuffled once, with one count per part.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from foldwise.functions.columns import column, double_array_literal, aliased
from foldwise.operators.relational import quantiles
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import ordered_scan


def medians_without_each(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    part: str,
    parts: Sequence[int],
    largest_group: int,
) -> DataFrame:
    """Compute exact per-group medians, excluding each of `parts` in turn.

    Returns one row per group with non-null values, with a `values` array in the order of `parts`. A median is
    null if no values remain. `largest_group` is an upper bound on the row count of any group.
    """
    values_df = _select_non_null_values(df, by, value, part)
    if largest_group <= quantiles.MAX_DIRECT_ROWS:
        counts_df, count_columns = _leave_one_out_counts(values_df, by, parts)
        running_window = (
            Window.partitionBy(*by)
            .orderBy("_value")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        windows = {
            "": running_window,
            "_total": running_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        sums = (
            F.sum(name).over(window).alias(name + suffix)
            for name in count_columns
            for suffix, window in windows.items()
        )
        cumulative_df = counts_df.select(*by, "_value", *sums)
    else:
        counts_df, count_columns = _leave_one_out_counts(
            _clip_to_median_bounds(values_df, by), by, parts
        )
        cumulative_df = ordered_scan(
            counts_df, by, ["_value"], sums={name: col(name) for name in count_columns}
        )
    return cumulative_df.groupBy(*by).agg(
        array(
            *(quantiles.interpolate_quantile(0.5, name) for name in count_columns)
        ).alias("values")
    )


def leave_one_out_modes(
    df: DataFrame, by: Sequence[str], value: str, part: str, parts: Sequence[int]
) -> DataFrame:
    """Like `medians_without_each`, but compute the numeric mode. Ties resolve to the smallest value."""
    counts_df, count_columns = _leave_one_out_counts(
        _select_non_null_values(df, by, value, part), by, parts
    )
    modes = (
        F.min(when(col(name) > 0, struct(-col(name), "_value")))["_value"]
        for name in count_columns
    )
    return counts_df.groupBy(*by).agg(array(*modes).alias("values"))


def _select_non_null_values(
    df: DataFrame, by: Sequence[str], value: str, part: str
) -> DataFrame:
    return df.select(
        *by, *aliased(_part=column(part), _value=column(value).cast("double"))
    ).dropna(subset="_value")


def _leave_one_out_counts(
    values_df: DataFrame, by: Sequence[str], parts: Sequence[int]
) -> tuple[DataFrame, list[str]]:
    """Return per-group value counts excluding each part in turn, and the names of the count columns."""
    counts = {
        f"_outside_{index}": count_if(~col("_part").eqNullSafe(part))
        for index, part in enumerate(parts)
    }
    return values_df.groupBy(*by, "_value").agg(*aliased(**counts)), list(counts)


def _clip_to_median_bounds(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Clip each group's values to an interval that contains the median of every part.

    The median of any union of parts lies between the per-part medians, so clipping preserves it while
    reducing the number of distinct values.
    """
    accuracy = quantiles.SKETCH_ACCURACY
    approx_bounds = percentile_approx(
        "_value",
        double_array_literal([0.5 - 3 / accuracy, 0.5 + 3 / accuracy]),
        accuracy,
    )
    # Use the full range for small parts, where the margin would not cover both middle values.
    bounds = when(count("*") >= 4 * accuracy, approx_bounds).otherwise(
        array(F.min("_value"), F.max("_value"))
    )
    keyed_df = values_df.withColumn("_group", struct(*by, lit(0).alias("_all")))
    bounds_df = (
        keyed_df.groupBy("_group", "_part")
        .agg(bounds.alias("_edges"))
        .groupBy("_group")
        .agg(*aliased(_low=F.min(get("_edges", 0)), _high=F.max(get("_edges", 1))))
    )
    return join_lookup(keyed_df, bounds_df, ["_group"]).withColumn(
        "_value", least(greatest("_value", "_low"), "_high")
    )
