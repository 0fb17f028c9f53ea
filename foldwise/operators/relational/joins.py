"""Lookup joins that use broadcasting or salting to handle any table size and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from foldwise.functions.columns import column
from foldwise.runtime import materialize, get_target_parallelism

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_SALTS = 1_000
_SALT_COLUMN = "_salt"
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its estimated size, reusable across joins."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize the table and estimate its size in bytes."""
        materialized_df = materialize(table)
        return cls(materialized_df, _estimate_table_bytes(materialized_df))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough for a broadcast join, which preserves input partitioning and order."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def part(self, condition: Column, *columns: Column | str) -> "Lookup":
        """Filter and project the table, re-estimating a large table's size in case it can now be broadcast."""
        table = self.table.filter(condition).select(*columns)
        return Lookup(
            table, self.n_bytes if self.is_small else _estimate_table_bytes(table)
        )

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join `rows` to the lookup table with an inner, left, left_semi or left_anti join.

        A small table is broadcast. Otherwise both sides are shuffled, with hot keys salted.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        return _salted_join(rows, self.table, on, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a single-use lookup table; see `Lookup.attach`."""
    return Lookup.of(table).attach(rows, on, how)


def _estimate_table_bytes(table: DataFrame) -> int:
    row_bytes = sum(
        _variable_length_bytes(field) for field in table.schema
    ) + _FIELD_BYTES * len(table.schema)
    return table.agg(F.sum(lit(row_bytes))).collect()[0][0] or 0


def _variable_length_bytes(field: StructField) -> Column | int:
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # Double the JSON length: a number serialized as four characters takes eight bytes in a row.
        return 2 * coalesce(octet_length(to_json(value)), lit(0)).cast("bigint")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("bigint")
    return 0


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join after salting keys that exceed one task's share of `rows` and replicating their lookup rows per salt."""
    n_salts = min(get_target_parallelism(rows.sparkSession), MAX_SALTS)
    key_hash = xxhash64(
        *(column(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], 1 / n_salts)
        .collect()[0][0]
    )
    salts_per_key = when(key_hash.isin(hot_keys), n_salts).otherwise(1)

    row_hash = F.hash(
        *(column(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    salted_df = rows.withColumn(_SALT_COLUMN, pmod(row_hash, salts_per_key))
    replicated_df = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
