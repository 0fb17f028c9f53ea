"""Per-column statistics used to fit preprocessing stages. Each result has one entry per column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, lit, struct, when

from foldwise.functions.columns import aliased
from foldwise.functions.missing import finite, present_text
from foldwise.functions.numeric import (
    population_stddev,
    sample_skewness,
    has_multiple_values,
)
from foldwise.operators.relational.ordering import first_per_group
from foldwise.operators.relational.quantiles import quantiles
from foldwise.operators.relational.reshape import melt


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics of a column's finite values. All fields are None if there are no finite values."""

    mean: float | None = None
    deviation: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    skew: float | None = None


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumericSummary]:
    """Compute each column's mean, population standard deviation, min, max and bias-corrected skewness in one pass."""
    if not columns:
        return {}
    mean = when(has_multiple_values("value"), avg("value")).otherwise(F.min("value"))
    aggregates = (
        mean,
        population_stddev("value"),
        F.min("value"),
        F.max("value"),
        sample_skewness("value"),
    )
    rows = (
        melt(df, [], columns, finite).groupBy("column_name").agg(*aggregates).collect()
    )
    summaries = {name: NumericSummary(*values) for name, *values in rows}
    return {name: summaries.get(name, NumericSummary()) for name in columns}


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values. All are None for a column with no finite values."""
    if not columns:
        return {}
    long_df = melt(df, [], columns, finite)
    quantiles_by_column = dict(
        quantiles(
            long_df, ["column_name"], "value", levels, largest_group=df.count()
        ).collect()
    )
    return {
        name: quantiles_by_column.get(name, [None] * len(levels)) for name in columns
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's finite values."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def mode_per_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's most frequent non-null `value`, breaking ties by the smallest value."""
    counts_df = df.dropna(subset="value").groupBy(*by, "value").count()
    return first_per_group(counts_df, by, [desc("count"), "value"]).drop("count")


def column_modes(
    df: DataFrame, columns: Sequence[str], value_fn: Callable[[str], Column]
) -> dict[str, object]:
    """Compute the mode of each column after applying `value_fn`."""
    if not columns:
        return {}
    modes = dict(
        mode_per_group(melt(df, [], columns, value_fn), ["column_name"]).collect()
    )
    return {name: modes.get(name) for name in columns}


def value_counts(
    df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Count rows (`n_rows`) per column and distinct value, with the value stored in `number` or `text`.

    The row where both are null counts the missing values. Passing a 0/1 `label` adds a `positives` count.
    """

    def to_value_struct(name: str) -> Column:
        number = finite(name) if name in numeric_columns else lit(None).cast("double")
        text = (
            lit(None).cast("string") if name in numeric_columns else present_text(name)
        )
        return struct(*aliased(number=number, text=text))

    label_columns = [label] if label else []
    long_df = melt(
        df, label_columns, [*numeric_columns, *categorical_columns], to_value_struct
    ).select("column_name", "value.*", *label_columns)
    return long_df.groupBy("column_name", "number", "text").agg(
        count("*").alias("n_rows"),
        *(F.sum(name).alias("positives") for name in label_columns)
    )
