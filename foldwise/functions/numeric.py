"""Numeric expressions for scalars and short arrays, plus aggregates not built into Spark."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    count,
    covar_pop,
    exp,
    expm1,
    expr,
    get,
    lit,
    log1p,
    shiftright,
    signum,
    skewness,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from foldwise.functions.columns import ColumnOrName, column, double_sql, quoted

COMPARISON_DECIMALS = 9
MARGIN_LIMIT = 50.0
# Scales the median absolute deviation to estimate the standard deviation of normally distributed data.
MAD_TO_STDDEV = 1.4826


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a value so that floating-point summation order in distributed aggregates cannot affect rankings."""
    return F.round(column(value), COMPARISON_DECIMALS)


def clip(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip a value to `[lower, upper]`. Unlike `least` and `greatest`, this preserves nulls."""
    x = column(value)
    return when(x < lower, lower).when(x > upper, upper).otherwise(x)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return coalesce(try_divide(column(numerator), column(denominator)), lit(0.0))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division, which stays exact for row counts beyond double precision."""
    return call_function("div", numerator, lit(denominator))


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert a margin or log-odds to a probability."""
    return 1 / (1 + exp(-clip(margin, -MARGIN_LIMIT, MARGIN_LIMIT)))


def yeo_johnson(value: ColumnOrName, power: Column) -> Column:
    """Apply the Yeo-Johnson (2000) power transform, which also supports negative values."""
    x = column(value)
    exponent = when(x >= 0, power).otherwise(2 - power)
    log1p_abs = log1p(F.abs(x))
    return signum(x) * coalesce(
        try_divide(expm1(exponent * log1p_abs), exponent), log1p_abs
    )


def yeo_johnson_inverse(value: ColumnOrName, power: Column) -> Column:
    """Invert `yeo_johnson`, returning null for values outside the transform's range."""
    x = column(value)
    exponent = when(x >= 0, power).otherwise(2 - power)
    abs_x = F.abs(x)
    return signum(x) * expm1(
        when(exponent == 0, abs_x).otherwise(log1p(exponent * abs_x) / exponent)
    )


def bin_index(value: ColumnOrName, edges: ColumnOrName, n_edges: int) -> Column:
    """Return the bin index: the number of edges at or below the value, checking at most `n_edges` edges."""
    x, edges_col = column(value), column(edges)
    indicators = (
        when(get(edges_col, index) <= x, 1).otherwise(0) for index in range(n_edges)
    )
    return when(x.isNotNull(), sum(indicators, lit(0)))


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum of the terms, nested as a balanced tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})"


def dot(array_name: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and fixed weights, unrolled to enable codegen."""
    terms = [
        f"{quoted(array_name)}[{index}] * {double_sql(weight)}"
        for index, weight in enumerate(weights)
    ]
    return expr(sum_sql(terms))


def euclidean_distance(array_name: str, point: Sequence[float]) -> Column:
    """Compute the Euclidean distance between an array column and a fixed point."""
    diffs = [
        f"({quoted(array_name)}[{index}] - {double_sql(value)})"
        for index, value in enumerate(point)
    ]
    return sqrt(expr(sum_sql([f"{diff} * {diff}" for diff in diffs])))


def mean_ignore_nulls(*values: Column) -> Column:
    """Return the mean of the non-null expressions, or null if all are null."""
    total = sum(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, sum(value.isNotNull().cast("int") for value in values))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array, or null if it is empty. The array must not contain nulls."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a null-free array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. A variance check is unreliable due to rounding error."""
    return F.min(column(value)) < F.max(column(value))


def population_stddev(value: ColumnOrName) -> Column:
    """Compute a group's population standard deviation, returning exactly 0 if all values are equal."""
    return stddev_pop(column(value)) * has_multiple_values(value).cast("double")


def sample_skewness(value: ColumnOrName) -> Column:
    """Compute a group's bias-corrected skewness, or null if it is constant or has fewer than three values."""
    n = count(column(value)).cast("double")
    return when(
        (n > 2) & has_multiple_values(value),
        skewness(column(value)) * sqrt(n * (n - 1)) / (n - 2),
    )


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, returning null where Spark's `corr` would fail."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    return try_divide(
        covar_pop(paired_x, paired_y),
        population_stddev(paired_x) * population_stddev(paired_y),
    )
