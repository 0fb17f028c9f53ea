"""Normalize missing values by converting NaN, infinities and null-like strings to SQL null.

These functions are called once per column on wide tables. When given a column name, they build the expression
from a SQL string, which takes one JVM call instead of dozens.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from foldwise.functions.columns import ColumnOrName, column, quoted

# Strings treated as missing values. Matching is exact, and the empty string is not included.
NULL_STRINGS = ("null", "Null", "NULL", "nan", "Nan", "NaN", "NAN", "na", "Na", "NA")


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(column(value).cast("double")) < math.inf


def finite_sql(value: str) -> str:
    """Return the SQL string equivalent of `finite` for a SQL expression."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    if isinstance(value, str):
        return expr(finite_sql(quoted(value)))
    return when(is_finite(value), value.cast("double"))


def present_text(
    value: ColumnOrName, null_words: Sequence[str] = NULL_STRINGS
) -> Column:
    """Cast to string, replacing values in `null_words` with null."""
    if isinstance(value, str) and null_words == NULL_STRINGS:
        return expr(
            f"if(string({quoted(value)}) IN {NULL_STRINGS}, NULL, string({quoted(value)}))"
        )
    text = column(value).cast("string")
    return when(~text.isin(*null_words), text)


def missing_to_null(
    value: ColumnOrName, data_type: DataType, null_words: Sequence[str] = NULL_STRINGS
) -> Column:
    """Replace the missing-value markers for `data_type` with null, preserving the column's type."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(is_finite(value), column(value))
    if isinstance(data_type, StringType):
        return present_text(value, null_words)
    return column(value)
