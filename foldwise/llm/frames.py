"""Shared DataFrame utilities for corpus operators: column aliasing, Arrow UDFs and checkpointing."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from foldwise.functions.columns import column
from foldwise.runtime import get_shared_dir

Data = TypeVar("Data")
Tool = TypeVar("Tool")

BATCH_BYTES = 8 * 2**20
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes to handle long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, input_col: Column
) -> Column:
    """Apply `func` to batches of `input_col` as an Arrow UDF."""
    use_small_batches(SparkSession.active())

    def transform_batch(values: pa.Array) -> pa.Array:
        return func(values)

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into each filter and column using it.
    return arrow_udf(transform_batch, return_type).asNondeterministic()(input_col)


def cache_per_worker(data: Data, factory: Callable[[Data], Tool]) -> Callable[[], Tool]:
    """Broadcast `data` and return a getter that lazily calls `factory(data)` once per worker process.

    `data` must be plain data of bounded size. The cached object's state persists across tasks, so it must only
    affect performance, never results.
    """
    broadcast = SparkSession.active().sparkContext.broadcast({"data": data})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(broadcast.value["data"])
        return broadcast.value["tool"]

    return get_or_create


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting existing columns with the same names."""
    alias = f"_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(alias, struct_col)
    return tmp_df.withColumns(
        {name: col(alias)[name] for name in tmp_df.schema[alias].dataType.names}
    ).drop(alias)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its upstream shuffle files.

    Its lineage should start from tables or checkpoints, so that nothing else depends on those files.
    """
    get_shared_dir(df.sparkSession)
    renamed_df = df.toDF(*(f"_stored_{index}" for index in range(len(df.columns))))
    checkpointed_df = renamed_df.checkpoint()
    renamed_df.rdd.cleanShuffleDependencies(blocking=False)
    return checkpointed_df.toDF(*df.columns)


@dataclass(frozen=True)
class Carried:
    """Passthrough columns under internal aliases, to avoid name collisions with an operator's working columns."""

    frame: DataFrame
    names: dict[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, replaced_cols: Collection[str] = (), **inputs: Column
    ) -> "Carried":
        """Drop `replaced_cols`, alias the remaining columns, and add `inputs` under their keyword names."""
        aliases = {f"_carried_{index}": name for index, name in enumerate(df.columns)}
        dropped_cols = {name.lower() for name in replaced_cols}
        names = {
            alias: name
            for alias, name in aliases.items()
            if name.lower() not in dropped_cols
        }
        return cls(
            df.select("*", *inputs.values())
            .toDF(*aliases, *inputs)
            .select(*names, *inputs),
            names,
        )

    def schema(self, extra_ddl: str) -> StructType:
        """Return the schema of the passthrough columns, followed by the fields in `extra_ddl`."""
        return StructType(
            [
                *(self.frame.schema[alias] for alias in self.names),
                *StructType.fromDDL(extra_ddl),
            ]
        )

    def restore(self, df: DataFrame, **renames: str) -> DataFrame:
        """Restore the passthrough columns' original names and apply any `old="new"` renames."""
        return df.toDF(*((self.names | renames).get(name, name) for name in df.columns))
