"""Column selection and renaming, schema alignment, value normalization and row filtering."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, lit, nullif, when
from pyspark.sql.types import DataType, StringType

from foldwise.functions.columns import ColumnOrName, column, map_lookup, quoted
from foldwise.functions.delimited import repaired_names
from foldwise.functions.missing import (
    NULL_STRINGS,
    finite,
    missing_to_null,
    present_text,
)
from foldwise.functions.numeric import clip
from foldwise.operators.tables.statistics import column_quantiles


def columns_of_type(
    df: DataFrame, *types: type[DataType], ignore: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns matching any of the given types, such as `NumericType`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in ignore
    ]


def select_columns(
    df: DataFrame,
    *types: type[DataType],
    ignore: Sequence[str] = (),
    passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select the `passthrough` columns, followed by all columns of the given types that are not in `ignore`."""
    selected = columns_of_type(df, *types, ignore=[*ignore, *passthrough])
    return df.select(*map(quoted, [*passthrough, *selected]))


def get_columns_by_type(df: DataFrame) -> DataFrame:
    """Sanitize column names: fill in blanks, number duplicates and replace characters that estimators reject."""
    header_df = df.sparkSession.range(1).select(repaired_names(lit(df.columns)))
    return df.toDF(*header_df.first()[0])


def parse_numeric_columns(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Cast string columns to double if they contain only numbers and missing values, as is common in CSV input."""
    string_cols = columns_of_type(df, StringType, ignore=ignore)
    if not string_cols:
        return df
    parsed = {name: column(name).try_cast("double") for name in string_cols}
    is_missing = {
        name: present_text(name, ("", *NULL_STRINGS)).isNull() for name in string_cols
    }
    numeric_flags = df.agg(
        *(bool_and(parsed[name].isNotNull() | is_missing[name]) for name in string_cols)
    ).collect()[0]
    return df.withColumns(
        {
            name: parsed[name]
            for name, is_numeric in zip(string_cols, numeric_flags)
            if is_numeric
        }
    )


def normalize_missing(
    df: DataFrame,
    columns: Sequence[str],
    sentinels: Mapping[str, object] | None = None,
    null_strings: Sequence[str] = NULL_STRINGS,
) -> DataFrame:
    """Replace NaN, infinities, `null_strings` and per-column sentinel values with null."""
    exprs = {
        name: missing_to_null(name, df.schema[name].dataType, null_strings)
        for name in columns
    }
    for name, sentinel in (sentinels or {}).items():
        exprs[name] = nullif(exprs[name], lit(sentinel))
    return df.withColumns(exprs)


def drop_incomplete(
    df: DataFrame, features: Sequence[str], label: str, min_completeness: float = 0.7
) -> DataFrame:
    """Keep labeled rows with at least a `min_completeness` fraction of features populated, rounding the count up."""
    min_non_null = math.ceil(round(min_completeness * len(features), 9))
    return df.filter(column(label).isNotNull()).dropna(
        thresh=min_non_null, subset=[*map(quoted, features)]
    )


def clip_values(
    df: DataFrame, columns: Sequence[str], lower: float = -1e6, upper: float = 1e6
) -> DataFrame:
    """Clip numeric columns to `[lower, upper]`, preserving data types and nulls."""
    return df.withColumns(
        {
            name: clip(name, lower, upper).cast(df.schema[name].dataType)
            for name in columns
        }
    )


@dataclass(frozen=True)
class CleaningStage:
    """Pipeline stage applying `normalize_missing` and `clip_values`, so a saved model cleans its input at inference."""

    numeric: Sequence[str]
    categories: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return clip_values(
            normalize_missing(df, [*self.numeric, *self.categories]), self.numeric
        )


def recode_values(
    value: ColumnOrName, mapping: Mapping, other: object = None
) -> Column:
    """Recode values using `mapping`, preserving nulls. Unmapped values become `other`, or are kept if it is None."""
    fallback = (
        column(value) if other is None else when(column(value).isNotNull(), other)
    )
    return coalesce(map_lookup(value, mapping), fallback)


@dataclass(frozen=True)
class SchemaAlignment:
    """Aligns a DataFrame to the training schema: selects by name, casts, and fills missing columns with null."""

    types: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "SchemaAlignment":
        return cls({name: df.schema[name].dataType.simpleString() for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {
            name: column(name) if name in df.columns else lit(None)
            for name in self.types
        }
        return df.select(
            *(
                exprs[name].try_cast(dtype).alias(name)
                for name, dtype in self.types.items()
            )
        )


@dataclass(frozen=True)
class OutlierBounds:
    """Inclusive bounds for a column's non-outlier values. Both are None if the column has no finite values."""

    name: str
    lower: float | None
    upper: float | None

    def verdict(self) -> Column:
        """Classify each row as `missing`, `low`, `high` or `kept`."""
        value = finite(self.name)
        outlier_status = when(value < self.lower, "low").when(
            value > self.upper, "high"
        )
        return outlier_status.when(value.isNull(), "missing").otherwise("kept")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter(self.verdict() == "kept")


def fit_outlier_bounds(
    df: DataFrame, name: str, iqr_multiplier: float = 1.5
) -> OutlierBounds:
    """Compute Tukey's fences, `iqr_multiplier` interquartile ranges below Q1 and above Q3."""
    q1, q3 = column_quantiles(df, [name], [0.25, 0.75])[name]
    if q1 is None:
        return OutlierBounds(name, None, None)
    return OutlierBounds(
        name, q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
