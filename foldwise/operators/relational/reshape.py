"""Helpers to deduplicate, union, join, pivot and unpivot DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from foldwise.functions.columns import column, quoted


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Select `key` and `columns` with one row per key, assuming rows that share a key are exact duplicates."""
    return df.select(*map(quoted, dict.fromkeys([*key, *columns]))).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack.")
    if len(dfs) == 1:
        return dfs[0]
    # Build a balanced union tree to avoid quadratic plan analysis time with hundreds of DataFrames.
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def union_tagged(dfs: Mapping[object, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames by column name, recording each source's mapping key in the `tag` column."""
    return union_all(df.withColumn(tag, lit(key)) for key, df in dfs.items())


def melt(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    value_func: Callable[[str], Column] = column,
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column, with the column name and `value_func(column_name)`."""
    wide_df = df.select(
        *map(quoted, ids),
        *(value_func(column_name).alias(column_name) for column_name in columns)
    )
    return wide_df.unpivot([*map(quoted, ids)], [*map(quoted, columns)], name, value)


def pivot_values(
    df: DataFrame,
    index: Sequence[str],
    pivot: str,
    column_names: Mapping[object, str],
    aggregate: Column,
) -> DataFrame:
    """Pivot to one row per `index`. `column_names` maps the `pivot` values to include to their output names."""
    wide_df = df.groupBy(*index).pivot(pivot, list(column_names)).agg(aggregate)
    return wide_df.toDF(*index, *column_names.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregated DataFrames with one row per group, treating null join keys as equal."""
    join_key = struct(*by, lit(0).alias("_all"))
    joined_df = left.withColumn("_group", join_key).join(
        right.withColumn("_group", join_key).drop(*by), "_group", how
    )
    return joined_df.withColumns({name: col("_group")[name] for name in by}).drop(
        "_group"
    )
