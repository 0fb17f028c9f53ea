"""Smoothed target encoding of categorical columns, computed for all cross-validation splits at once.

Each split uses only its own training rows. Those are further divided into inner folds (`_part`), and a training row
is encoded from the inner folds other than its own, which prevents target leakage. The encodings stay in a DataFrame,
so there is no limit on column cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    struct,
)

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import ratio_or_zero, round_for_comparison
from foldwise.operators.learning.examples import (
    Examples,
    sort_deterministically,
    repartition_deterministically,
)
from foldwise.operators.relational.joins import Lookup
from foldwise.operators.tables.sampling import HOLDOUT
from foldwise.runtime import collect_bounded, materialize, create_small_df

N_PARTS = 5
# Smoothing weight: the number of pseudo-rows with the global mean added to each category.
SMOOTHING_ROWS = 10

_CATEGORY_KEY = ["task", "column_no", "_category"]
_FOLD_PART_KEY = ["fold", "_part"]


@dataclass(frozen=True)
class CategoryMeanEncoder:
    """Target encoder for new rows. Appends the encoded `categories` to `features`, repeated once per split."""

    means: Lookup
    overall: float
    n_columns: int
    n_splits: int

    def transform(self, df: DataFrame) -> DataFrame:
        encoded_features = concat(
            "features",
            array_repeat(coalesce("_mean", lit(self.overall)), self.n_splits),
        )
        for col_index in range(self.n_columns):
            lookup = self.means.part(
                col("column_no") == col_index, "_category", "_mean"
            )
            joined_df = lookup.attach(
                df.withColumn("_category", col("categories")[col_index]), ["_category"]
            )
            df = joined_df.withColumn("features", encoded_features).drop(
                "_category", "_mean"
            )
        return df.drop("categories")


class FoldTargetStatistics:
    """Label sums and row counts per category, fold and inner fold."""

    def __init__(self, examples: Examples, fold: Column):
        self._examples = examples
        self._keyed = examples.stored.withColumns(
            {"fold": fold, "_part": pmod(F.hash("row_id", lit(0)), N_PARTS)}
        )
        categories = posexplode("categories").alias(*_CATEGORY_KEY[1:])
        exploded_df = examples.expanded(self._keyed).select(
            "task", *_FOLD_PART_KEY, "label", categories
        )
        self._sums = materialize(
            exploded_df.groupBy(*_CATEGORY_KEY, *_FOLD_PART_KEY).agg(
                *aliased(n=count("*"), total=F.sum("label"))
            )
        )
        fold_totals_df = (
            self._sums.filter("column_no = 0")
            .groupBy("task", *_FOLD_PART_KEY)
            .sum("n", "total")
        )
        self._overall = sorted(collect_bounded(fold_totals_df, "parts of folds"))
        self.left_out: list[int] = sorted(
            {HOLDOUT, *(row.fold for row in self._overall)}
        )

    def encoded_rows(self) -> DataFrame:
        """Return the examples with their `fold` and each column's per-split target encodings appended to `features`."""
        schema = "task string, fold int, _part int, n bigint, total double"
        priors = array(
            *(
                ratio_or_zero(*_out_of_fold_sums(["task"], fold))
                for fold in self.left_out
            )
        )
        priors_df = create_small_df(
            self._examples.spark, self._overall, schema
        ).withColumn("priors", priors)
        means = array(
            *(
                _smoothed_mean(
                    *_out_of_fold_sums(_CATEGORY_KEY, fold), col("priors")[i]
                )
                for i, fold in enumerate(self.left_out)
            )
        )
        key_cols = ["column_no", "_category", *_FOLD_PART_KEY]
        has_multiple_tasks = len(self._examples.sizes) > 1
        encodings_df = self._sums.join(
            broadcast(priors_df.drop("n", "total")), ["task", *_FOLD_PART_KEY]
        ).withColumn("means", means)
        if has_multiple_tasks:
            encodings_df = encodings_df.groupBy(key_cols).agg(
                map_from_entries(collect_list(struct("task", "means"))).alias("means")
            )
        lookup = Lookup.of(encodings_df.select(*key_cols, "means"))
        mean_cols = [
            f"_means_{col_index}" for col_index in range(len(self._examples.indicators))
        ]
        column_lookups = [
            lookup.part(
                col("column_no") == col_index,
                "_category",
                *_FOLD_PART_KEY,
                col("means").alias(name),
            )
            for col_index, name in enumerate(mean_cols)
        ]
        joined_df = self._examples.with_indicators(self._joined(column_lookups)).drop(
            "categories", "_category", "_part"
        )
        encoded_features = concat(
            "features",
            *(
                col(name)[col("task")] if has_multiple_tasks else name
                for name in mean_cols
            ),
        )
        if has_multiple_tasks:
            return (
                self._examples.expanded(materialize(joined_df))
                .withColumn("features", encoded_features)
                .drop(*mean_cols)
            )
        return self._examples.expanded(
            materialize(
                joined_df.withColumn("features", encoded_features).drop(*mean_cols)
            )
        )

    def for_new_rows(self, task: str) -> CategoryMeanEncoder:
        """Return a target encoder fitted on all of a task's folds, excluding the holdout."""
        fold_totals = [
            (n, total)
            for row_task, fold, _, n, total in self._overall
            if row_task == task and fold != HOLDOUT
        ]
        global_mean = round(
            sum(total for _, total in fold_totals)
            / max(sum(n for n, _ in fold_totals), 1),
            9,
        )
        training_sums_df = self._sums.filter(
            (col("task") == task) & (col("fold") != HOLDOUT)
        )
        mean = _smoothed_mean(F.sum("total"), F.sum("n"), lit(global_mean)).alias(
            "_mean"
        )
        means = Lookup.of(training_sums_df.groupBy("column_no", "_category").agg(mean))
        return CategoryMeanEncoder(
            means, global_mean, len(self._examples.indicators), len(self.left_out)
        )

    def _joined(self, column_lookups: Sequence[Lookup]) -> DataFrame:
        """Join each column's encodings to the examples, preserving their partitioning and sort order.

        Only lookups too large to broadcast cause a shuffle. Those are joined first, while the rows are narrow.
        """

        def join_lookups(df: DataFrame, is_small: bool) -> DataFrame:
            for col_index, lookup in enumerate(column_lookups):
                if lookup.is_small == is_small:
                    df = lookup.attach(
                        df.withColumn("_category", col("categories")[col_index]),
                        ["_category", *_FOLD_PART_KEY],
                    )
            return df

        if all(lookup.is_small for lookup in column_lookups):
            return join_lookups(self._keyed, is_small=True)
        repartitioned_df = repartition_deterministically(
            join_lookups(self._keyed, is_small=False), self._examples.n_cells
        )
        return sort_deterministically(
            join_lookups(repartitioned_df, is_small=True), ["task"]
        )


def _out_of_fold_sums(by: Sequence[str], held_out_fold: int) -> list[Column]:
    """Return the label sum and row count over a split's training folds. Training rows exclude their own inner fold."""
    is_training = (~col("fold").isin(held_out_fold, HOLDOUT)).cast("int")
    group_window = Window.partitionBy(*by)
    inner_fold_window = Window.partitionBy(*by, "_part")
    sums = (F.sum(col(name) * is_training) for name in ("total", "n"))
    return [
        sum_expr.over(group_window) - sum_expr.over(inner_fold_window) * is_training
        for sum_expr in sums
    ]


def _smoothed_mean(total: Column, n_rows: Column, prior: Column) -> Column:
    return round_for_comparison(
        (total + SMOOTHING_ROWS * prior) / (n_rows + SMOOTHING_ROWS)
    )
