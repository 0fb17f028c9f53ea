"""Helpers for safely quoted column references and compact literals for fitted parameters."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, from_json, lit, try_element_at
from pyspark.sql.types import ArrayType, StructType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a string as a literal top-level column name, or return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def double_array(sql_exprs: Iterable[str]) -> Column:
    """Build an `array<double>` from SQL expressions in a single JVM call, regardless of length."""
    return expr(f"CAST(array({', '.join(sql_exprs)}) AS array<double>)")


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build an `array<double>` literal."""
    return double_array(map(double_sql, values))


def integers(values: Iterable[int]) -> Column:
    """Build an `array<int>` literal."""
    return expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<int>)"
    )


def records(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Build an array-of-structs literal from a few driver-side tuples, for use with `inline`."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return from_json(lit(rows_json), ArrayType(struct_type))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `key` in a small dictionary, returning null if it is not found."""
    if not mapping:
        return lit(None)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, column(key))


def aliased(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select`, `agg` and `struct`."""
    return [expression.alias(name) for name, expression in expressions.items()]
