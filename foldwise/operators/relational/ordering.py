"""Row numbers, running totals and ranks within groups of any size.

A standard window processes an entire group in one task. These operators split each group into consecutive blocks
and run the window per block. One carry row per block supplies the aggregates of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from foldwise.functions.columns import ColumnOrName, column
from foldwise.runtime import materialize, get_target_parallelism

BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"
_BLOCKS_PER_TASK = 8


def assign_range_blocks(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks and add the block ID as `BLOCK_COLUMN`.

    Block IDs increase with the sort order within each group. Range boundaries are sampled, so a plan that
    reads the result twice must materialize it first.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Compute row numbers and running aggregates per group without processing a whole group in one task.

    Adds a 1-based `position` and `group_rows`. Each name in `sums` becomes a running sum that includes the
    current row, with the group total in `<name>_total`; each name in `maxima` becomes a running maximum.
    `order` should have no ties. Pass an evenly distributed `block` expression that increases with the sort
    order to skip the shuffle and checkpoint needed for range partitioning.
    """
    sums = {"position": lit(1), **(sums or {})}
    maxima = maxima or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}

    blocks_df = (
        materialize(assign_range_blocks(df, by, order))
        if block is None
        else df.withColumn(BLOCK_COLUMN, block)
    )
    values_df = blocks_df.withColumns({**sums, **maxima, _CARRY_COLUMN: lit(False)})

    group_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        values_df.groupBy(*by, BLOCK_COLUMN)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            *by,
            BLOCK_COLUMN,
            *(
                agg_func(name).over(preceding_blocks).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in sums),
            lit(True).alias(_CARRY_COLUMN),
        )
    )

    running_window = (
        Window.partitionBy(*by, BLOCK_COLUMN)
        .orderBy(desc(_CARRY_COLUMN), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_funcs |= {f"{name}_total": first for name in sums}
    return (
        values_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter(~col(_CARRY_COLUMN))
        .drop(BLOCK_COLUMN, _CARRY_COLUMN)
        .withColumnRenamed("position_total", "group_rows")
    )


def seeded_hash(key: str, seed: Column | int) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the seed and the row's key."""
    return xxhash64(lit(seed).cast("bigint"), column(key))


def seeded_uniform(key: str, seed: Column | int) -> Column:
    """Scale `seeded_hash` to a uniform value between 0 and 1."""
    return seeded_hash(key, seed) / 2.0**64 + 0.5


def assign_random_positions(
    df: DataFrame,
    key: str,
    seed: Column | int,
    by: Sequence[str] = (),
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add `group_rows` and each row's `position` in a seeded random permutation of its group.

    With `strata`, rows are ordered by stratum and permuted within each one, so every k-th position forms a
    stratified sample. The result is independent of input partitioning and row order.
    """
    key_hash = seeded_hash(key, seed)
    block_bits = (
        get_target_parallelism(df.sparkSession) * _BLOCKS_PER_TASK
    ).bit_length()
    block = struct(*strata, shiftright(key_hash, 64 - block_bits).alias("_draw"))
    return ordered_scan(df, by, [*strata, key_hash, column(key)], block=block)


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    For a small `k` Spark keeps only `k` rows per group and task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return df.orderBy(*order).limit(k).withColumn("position", position)
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return df.withColumn("position", position).filter(col("position") <= k)
    top_df = ordered_scan(df, by, order).filter(col("position") <= k)
    return top_df.drop("group_rows").withColumn("position", col("position").cast("int"))


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Null keys compare equal, as in `groupBy`."""
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        df.withColumn("_position", position)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def mid_ranks(
    df: DataFrame, by: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with `ties`, their average rank `mid_rank`, and `n_ranked`.

    Ranks are 1-based and ascend by value. Additional `aggregates` are computed over the tied rows.
    """
    counts_df = df.groupBy(*by, value).agg(count("*").alias("ties"), *aggregates)
    cumulative_df = ordered_scan(counts_df, by, [value], sums={"_reached": col("ties")})
    mid_rank = col("_reached") - (col("ties") - 1) / 2
    return cumulative_df.select(
        *counts_df.columns,
        mid_rank.alias("mid_rank"),
        col("_reached_total").alias("n_ranked"),
    )
