"""Holdout splits, cross-validation folds, sampling and sample weights.

Randomness comes from hashing the seed and a unique key, so sizes are exact and results are deterministic
regardless of partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when

from foldwise.functions.columns import map_lookup
from foldwise.functions.missing import present_text
from foldwise.functions.numeric import integer_divide
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import (
    assign_random_positions,
    seeded_uniform,
    top_k,
)
from foldwise.operators.tables.labels import MAX_CLASSES
from foldwise.runtime import collect_bounded

DEFAULT_SEED = 42
SAMPLE_PERCENTS = (10, 25, 50, 75, 100)
# Fold index for holdout rows, which must never be used for training.
HOLDOUT = -1


def automatic_fold_count(n_rows: int) -> int:
    """Return the number of folds: 3 below 100 rows, 5 below 10,000 rows, otherwise 10."""
    return 3 if n_rows < 100 else 5 if n_rows < 10_000 else 10


def fold_from_position(n_folds: int, holdout_percent: int = 0) -> Column:
    """Derive a row's fold from the `position` added by `assign_random_positions`.

    `holdout_percent` of the rows, rounded up, are assigned to `HOLDOUT` at evenly spaced positions. The
    rest are assigned to folds round-robin.
    """

    def cumulative_holdout_count(n_rows: Column) -> Column:
        return integer_divide(n_rows * holdout_percent + 99, 100)

    row_index = col("position") - 1
    if holdout_percent == 0:
        return (row_index % n_folds).cast("int")
    is_holdout = cumulative_holdout_count(row_index + 1) > cumulative_holdout_count(
        row_index
    )
    fold_index = (row_index - cumulative_holdout_count(row_index)) % n_folds
    return when(is_holdout, HOLDOUT).otherwise(fold_index).cast("int")


def fold_from_key(key: str, n_folds: int) -> Column:
    """Derive the fold from an integer key alone, so it is stable when rows are added or removed."""
    return pmod(key, lit(n_folds)).cast("int")


def with_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    name: str = "fold",
) -> DataFrame:
    """Add a random zero-based fold index. Fold sizes differ by at most 1, overall and within each stratum."""
    positioned_df = assign_random_positions(df, key, seed, strata=strata)
    return positioned_df.withColumn(name, fold_from_position(n_folds)).drop(
        "position", "group_rows"
    )


def with_split(
    df: DataFrame,
    key: str,
    test_percent: int = 20,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a train/test `split` column, assigning `test_percent` of each stratum (within one row) to test."""
    split = when(fold_from_position(1, test_percent) == HOLDOUT, "test").otherwise(
        "train"
    )
    return (
        assign_random_positions(df, key, seed, strata=strata)
        .withColumn("split", split)
        .drop("position", "group_rows")
    )


def is_in_sample(percent: Column | int) -> Column:
    """Check whether a row from `assign_random_positions` is in the first `percent` of its group, rounded down."""
    return col("position") * 100 <= col("group_rows") * percent


def nested_samples(
    df: DataFrame,
    key: str,
    percents: Sequence[int],
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw nested samples, tagging each row with the `smallest_percent` whose sample contains it.

    Each sample takes exactly its percentage of each stratum, rounded down, and is a subset of the larger ones.
    """
    smallest_percent = coalesce(
        *(when(is_in_sample(percent), percent) for percent in sorted(percents))
    )
    sampled_df = assign_random_positions(df, key, seed, by=strata).withColumn(
        "smallest_percent", smallest_percent
    )
    return sampled_df.dropna(subset="smallest_percent").drop("position", "group_rows")


def sample_rows(
    df: DataFrame,
    key: str,
    max_rows: int,
    by: Sequence[str] = (),
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `max_rows` rows per group, or all if there are fewer, preserving stratum proportions."""

    def cumulative_sample_count(n_rows: Column) -> Column:
        return integer_divide(n_rows.cast("decimal(19)") * max_rows, col("group_rows"))

    is_sampled = cumulative_sample_count(col("position")) > cumulative_sample_count(
        col("position") - 1
    )
    return (
        assign_random_positions(df, key, seed, by, strata)
        .filter(is_sampled)
        .drop("position", "group_rows")
    )


def random_rows(
    df: DataFrame, key: str, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a small random sample of `n_rows` rows, or all if there are fewer, with their `position`.

    A prefilter keeps about twice that many rows, so the rest of the table is never sorted or shuffled.
    """
    random_value = seeded_uniform(key, seed)
    return top_k(
        df.filter(random_value * df.count() <= 2 * n_rows + 100),
        [],
        [random_value, key],
        n_rows,
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a balanced `class_weight`: each `label` class has equal total weight, and weights sum to the row count."""
    class_counts = _collect_class_counts(df)
    weights = {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }
    return df.withColumn("class_weight", map_lookup("label", weights).cast("double"))


def with_fairness_weights(df: DataFrame, sensitive_column: str) -> DataFrame:
    """Add a `fair_weight` that makes `label` independent of the sensitive group in the weighted data.

    Implements the reweighing method of Kamiran and Calders (2012). Missing values form one group.
    """
    class_counts = _collect_class_counts(df)
    class_prior = map_lookup(
        "label",
        {
            label: count / sum(class_counts.values())
            for label, count in class_counts.items()
        },
    )
    keyed_df = df.withColumn(
        "_group", struct(present_text(sensitive_column).alias("text"))
    )
    expected_count = F.sum("count").over(Window.partitionBy("_group")) * class_prior
    weights_df = (
        keyed_df.groupBy("_group", "label")
        .count()
        .select("_group", "label", (expected_count / col("count")).alias("fair_weight"))
    )
    return join_lookup(keyed_df, weights_df, ["_group", "label"]).drop("_group")


def _collect_class_counts(df: DataFrame) -> dict[object, int]:
    return dict(
        collect_bounded(
            df.dropna(subset="label").groupBy("label").count(), "classes", MAX_CLASSES
        )
    )
