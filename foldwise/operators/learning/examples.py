"""Training examples for one or more tasks, materialized once with deterministic partitioning and row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    lit,
    xxhash64,
)

from foldwise.functions.columns import (
    ColumnOrName,
    column,
    double_array,
    double_array_literal,
    aliased,
    quoted,
)
from foldwise.functions.matrices import to_matrix
from foldwise.functions.missing import present_text
from foldwise.operators.relational.ordering import assign_random_positions, top_k
from foldwise.operators.tables.encoding import unpivot_categories
from foldwise.runtime import KeyedCache, collect_bounded, materialize

SINGLE_TASK = "table"
MAX_TASKS = 10_000
MAX_INDICATORS = 32

_CELLS_IN_ONE_PARTITION = 100_000
_MAX_CELLS_PER_PARTITION = 8_000_000
_CELLS_IN_EIGHT_PARTITIONS = 8**2 * _CELLS_IN_ONE_PARTITION
# Below this threshold, materializing a read-optimized copy takes more time than it saves.
_CELLS_WORTH_A_COPY = 2_000_000


@dataclass(frozen=True)
class FeatureLayout:
    """Layout of the `features` array: numeric columns first, then one-hot encoded categorical columns.

    `categories` lists the values to one-hot encode per column. Every categorical column is also target encoded
    within each fold, so high-cardinality columns need no one-hot encoding.
    """

    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categories]

    def numbers(self) -> Column:
        return double_array(
            f"try_cast({quoted(name)} AS double)" for name in self.numeric
        )

    def features(self) -> Column:
        return concat(self.numbers(), *self.indicators(self._hashes()))

    def indicators(self, hashes: Column) -> list[Column]:
        """Build an indicator array for each one-hot encoded column from a row's category `hashes`."""
        indexed_values = enumerate(self.categories.values())
        return [
            _one_hot_encode(hashes[col_index], values)
            for col_index, values in indexed_values
            if values
        ]

    def arrays(self, with_indicators: bool = True) -> dict[str, Column]:
        """Return expressions for `features` and any hashed `categories`. Missing values form their own category."""
        features = self.features() if with_indicators else self.numbers()
        return {"features": features} | (
            {"categories": self._hashes()} if self.categories else {}
        )

    def _hashes(self) -> Column:
        return array(*(xxhash64(present_text(name)) for name in self.categories))


def fit_layout(
    df: DataFrame,
    numeric: Sequence[str],
    categories: Sequence[str] = (),
    max_indicators: int = MAX_INDICATORS,
) -> FeatureLayout:
    """Build a layout that one-hot encodes the categorical columns with at most `max_indicators` distinct values.

    Every value gets an indicator, however rare, but a model sees only those that occur in its training rows.
    """
    if not categories:
        return FeatureLayout(list(numeric))
    distinct_df = unpivot_categories(df, [], categories).dropna().distinct()
    category_rows = sorted(
        top_k(distinct_df, ["column_name"], ["category"], max_indicators + 1).collect()
    )
    values = {
        name: [row.category for row in category_rows if row.column_name == name]
        for name in categories
    }
    return FeatureLayout(
        list(numeric),
        {
            name: levels * (len(levels) <= max_indicators)
            for name, levels in values.items()
        },
    )


class Examples:
    """A dataset with `task`, `row_id`, a numeric `label` and `features`, plus any columns used to assign folds.

    Tasks are separate learning problems and may differ in feature count. Problems that share their features, such as
    resamplings of one table, are expressed as `variants`: an array of structs per row, whose fields override its
    columns. The rows are materialized once and exploded on read.

    Rows with `categories` require the matching `layout`. Their one-hot features, which `indicators` counts per
    column, are also added on read, so they are never shuffled.

    Every iteration of an MLlib fit runs one Spark task per partition. So if each row has `n_variants` that are fitted
    separately, a large table is partitioned according to its stored size rather than its exploded size.
    """

    def __init__(
        self,
        rows: DataFrame,
        layout: FeatureLayout = FeatureLayout(()),
        variants: Column | None = None,
        n_variants: int = 1,
    ):
        self.spark = rows.sparkSession
        self.indicators = [len(values) for values in layout.categories.values()]
        self._appended = layout.indicators(col("categories"))
        self._variants = variants
        shapes = (
            self.expanded(rows)
            .groupBy("task")
            .agg(F.count("*"), F.max(F.size("features")) + sum(self.indicators))
        )
        shapes = sorted(collect_bounded(shapes, "tasks", MAX_TASKS))
        self.sizes: dict[str, int] = {task: size for task, size, _ in shapes}
        self.widths: dict[str, int] = {task: width for task, _, width in shapes}
        total_cells = sum(size * width for _, size, width in shapes)
        self.n_cells = max(
            total_cells // n_variants, min(total_cells, _CELLS_IN_EIGHT_PARTITIONS)
        )
        self.n_partitions = _choose_partition_count(self.n_cells)
        self.stored = materialize_deterministically(
            rows.withColumn("label", col("label").cast("double")),
            self.n_cells,
            ["task"],
        )
        self.rows = self.expanded(self.with_indicators(self.stored))
        self._rows_by_task = KeyedCache()

    @classmethod
    def of_table(
        cls,
        df: DataFrame,
        layout: FeatureLayout,
        seed: int | None = None,
        stratify: bool = True,
        label: ColumnOrName = "label",
        keep: Sequence[str] = (),
        variants: Column | None = None,
        n_variants: int = 1,
    ) -> "Examples":
        """Create single-task examples from a table with `row_id` and `label`. Add a random `position` if given a seed."""
        arrays = layout.arrays(with_indicators=False)
        rows = df.select(
            "row_id",
            *keep,
            *aliased(label=column(label), task=lit(SINGLE_TASK), **arrays),
        )
        if seed is not None:
            rows = assign_random_positions(
                rows, "row_id", seed, strata=["label"] if stratify else []
            ).drop("group_rows")
        return cls(rows, layout, variants, n_variants)

    @property
    def is_worth_copying(self) -> bool:
        """Whether repeated reads justify a second materialized copy. False with variants, which would multiply its size."""
        return self._variants is None and self.n_cells >= _CELLS_WORTH_A_COPY

    def rows_of(self, task: str) -> DataFrame:
        """Return one task's rows, preserving partitioning and order. Large datasets are materialized per task."""
        task_df = self.rows.filter(col("task") == task)
        if len(self.sizes) == 1 or not self.is_worth_copying:
            return task_df
        return self._rows_by_task.get(task, lambda: materialize(task_df))

    def with_indicators(self, rows: DataFrame) -> DataFrame:
        """Append the one-hot encoded `categories` to the `features` of stored rows."""
        return (
            rows.withColumn("features", concat("features", *self._appended))
            if self._appended
            else rows
        )

    def expanded(self, rows: DataFrame) -> DataFrame:
        """Explode stored rows into one row per variant."""
        if self._variants is None:
            return rows
        exploded_df = rows.withColumn("_variant", explode(self._variants))
        fields = exploded_df.schema["_variant"].dataType.names
        return exploded_df.withColumns(
            {name: col("_variant")[name] for name in fields}
        ).drop("_variant")


def materialize_deterministically(
    rows: DataFrame, n_cells: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize rows with a partitioning and order that depend only on their IDs and the cell count.

    MLlib seeds its sampling per partition, so this makes a fit reproducible on any cluster and from
    any file layout. Within a partition, rows with the same `group_cols` values are contiguous.
    """
    return materialize(
        sort_deterministically(repartition_deterministically(rows, n_cells), group_cols)
    )


def repartition_deterministically(rows: DataFrame, n_cells: int) -> DataFrame:
    """Hash-partition by `row_id`. This is the shuffle step of `materialize_deterministically`."""
    return rows.repartition(_choose_partition_count(n_cells), "row_id")


def sort_deterministically(
    rows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort each partition by `group_cols`, then hashed `row_id`. This is the sort step of `materialize_deterministically`."""
    return rows.sortWithinPartitions(*group_cols, xxhash64("row_id"), "row_id")


def iter_task_batches(
    batches: Iterable[pa.RecordBatch], widths: Mapping[str, int]
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    """Yield (task, rows, feature matrix) per batch for each learning task in `widths`. Runs on executors."""
    for task, task_batch in split_by_task(batches):
        if task in widths:
            yield task, task_batch, to_matrix(task_batch["features"], widths[task])


def split_by_task(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch by learning task, yielding (task, rows) pairs."""
    for batch in batches:
        tasks = pc.unique(batch["task"]).to_pylist()
        for task in tasks:
            yield task, (
                batch
                if len(tasks) == 1
                else batch.filter(pc.equal(batch["task"], task))
            )


def _choose_partition_count(n_cells: int) -> int:
    """Choose few partitions for small tables, where job overhead dominates, and cap partition size for large ones."""
    return math.ceil(
        max(
            1,
            math.sqrt(n_cells / _CELLS_IN_ONE_PARTITION),
            n_cells / _MAX_CELLS_PER_PARTITION,
        )
    )


def _one_hot_encode(category_hash: Column, values: Sequence[str]) -> Column:
    """One-hot encode a category by slicing a zero-padded array that holds a single 1. Unknown values give all zeros."""
    count = len(values)
    position = array_position(
        array(*(xxhash64(lit(value).cast("string")) for value in values)), category_hash
    )
    return F.slice(
        double_array_literal([0] * (count - 1) + [1] + [0] * count),
        count + 1 - position.cast("int"),
        count,
    )
