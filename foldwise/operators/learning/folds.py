"""Cross-validation folds: the training and held-out rows of every split, preprocessed without leakage."""

import copy
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    lit,
    spark_partition_id,
    xxhash64,
)

from foldwise.operators.learning.batches import Batches, BatchFunction
from foldwise.operators.learning.category_means import (
    CategoryMeanEncoder,
    FoldTargetStatistics,
)
from foldwise.operators.learning.configs import COMPACT_VIEW_FAMILIES, Config, Split
from foldwise.operators.learning.examples import Examples, iter_task_batches
from foldwise.operators.learning.preparation import Preparation, describe_training_sets
from foldwise.operators.tables.sampling import DEFAULT_SEED, HOLDOUT
from foldwise.runtime import KeyedCache

# An additive function of preprocessed features and labels: its partial results over any partitioning sum to the total.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PARTIAL_SUMS_SCHEMA = "request int, total array<double>"
_MAX_COLLECTED_PARTIALS = 16


@dataclass(frozen=True)
class SharedPass:
    """The per-split preprocessing and requests that executors need to process multiple splits in one scan."""

    widths: dict[str, int]
    preparations: dict[Split, Preparation]
    requests: dict[Split, list]

    def blocks(
        self, batches: Iterable[pa.RecordBatch], held_out: bool = False
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
        """Yield the training or `held_out` rows, their preprocessed features and the requests for each batch and split."""
        for task, task_batch, features in iter_task_batches(batches, self.widths):
            rows = task_batch.drop_columns("features")
            folds = task_batch["fold"].to_numpy()
            for split, requests in self.requests.items():
                if split.task == task:
                    mask = (
                        folds == split.fold
                        if held_out
                        else (folds != split.fold) & (folds != HOLDOUT)
                    )
                    yield rows.filter(mask), self.preparations[split].apply(
                        features[mask]
                    ), requests


class FoldedExamples:
    """Examples with a `fold` per row and preprocessing fitted separately for each leave-one-fold-out split.

    Without a `fold` expression, all rows are training rows of the split that excludes only the holdout.
    Learners use `seed` unless `task_seeds` overrides it for their task. Set `own_rows_only` when no new rows
    will be preprocessed, to skip computing imputation values for features with no missing values.

    Categorical columns have two views. This one suits linear models: one-hot encoding where available, and
    target encoding otherwise. The `compact` view target encodes every categorical column as a single feature.
    """

    def __init__(
        self,
        examples: Examples,
        fold: Column | None = None,
        fill: str = "mean",
        standardize: bool = True,
        seed: int = DEFAULT_SEED,
        task_seeds: Mapping[str, int] | None = None,
        own_rows_only: bool = False,
    ):
        self.spark = examples.spark
        self.examples = examples
        self.seed = seed
        self._task_seeds = task_seeds or {}
        self._fold = fold = lit(0) if fold is None else fold
        self._means = (
            FoldTargetStatistics(examples, fold) if examples.indicators else None
        )
        self._mean_folds = self._means.left_out if self._means else []
        self._n_means = len(examples.indicators) * len(self._mean_folds)
        self.rows = (
            self._means.encoded_rows()
            if self._means
            else examples.rows.withColumn("fold", fold)
        )
        self._batches = Batches(
            self.rows.select("task", "fold", "row_id", "label", "features")
        )
        self._cached = KeyedCache()
        # Solutions of iterative fits, used to warm-start the same problem on other splits.
        self.solutions: dict[Hashable, np.ndarray] = {}
        self.training_sets = describe_training_sets(
            examples, self.rows, fill, standardize, self._n_means, own_rows_only
        )
        self.compact = self
        if self._means:
            self.compact = self._narrowed(
                lambda split: self._in_view(split, with_indicators=False)
            )
            self.training_sets = self._narrowed(
                lambda split: self._in_view(split, with_indicators=True)
            ).training_sets

    def view_for(self, config: Config) -> "FoldedExamples":
        """Return the feature view for a configuration's model family."""
        return self.compact if config.family in COMPACT_VIEW_FAMILIES else self

    def keeping(self, col_indices: Collection[int]) -> "FoldedExamples":
        """Return a copy with both views restricted to the given source columns, indexed numeric first, then categorical."""

        def get_feature_mask(split: Split) -> np.ndarray:
            n_numeric = self._n_numbers(split)
            indicator_counts = self.examples.indicators
            cat_indices = n_numeric + np.arange(len(indicator_counts))
            source_indices = [
                np.arange(n_numeric),
                cat_indices.repeat(indicator_counts or 0),
                cat_indices.repeat(len(self._mean_folds)),
            ]
            return np.isin(np.concatenate(source_indices), list(col_indices))

        view = self._narrowed(get_feature_mask)
        view.compact = self.compact._narrowed(get_feature_mask)
        return view

    def category_means(self, task: str) -> CategoryMeanEncoder | None:
        """Return the target encoder for new rows, or None if there are no categorical columns."""
        return self._means and self._means.for_new_rows(task)

    def seed_of(self, split: Split) -> int:
        return self._task_seeds.get(split.task, self.seed)

    def validation_splits(self) -> list[Split]:
        """Return one split per task and fold."""
        return [split for split in self.training_sets if split.fold != HOLDOUT]

    def final_splits(self) -> list[Split]:
        """Return one split per task that trains on all of its folds."""
        return [split for split in self.training_sets if split.fold == HOLDOUT]

    def fingerprint(self) -> str:
        """Return a digest of the rows, their folds and the seed. Stored results stay valid while it is unchanged."""
        digest = bit_xor(xxhash64("task", "row_id", "fold", "label", "features"))
        return self.rows.agg(concat_ws("-", F.hex(digest), lit(self.seed))).collect()[
            0
        ][0]

    def preparation(self, split: Split) -> Preparation:
        return self.training_sets[split].preparation

    def training_rows(self, split: Split) -> DataFrame:
        """Return a split's preprocessed training rows."""
        return self._prepared(split, ~col("fold").isin(split.fold, HOLDOUT))

    def cached_training_rows(self, split: Split) -> DataFrame:
        """Return the `training_rows`, cached until the split is released."""
        return self._cached.get(
            (split, "rows"), lambda: self.training_rows(split).persist()
        )

    def training_vectors(self, split: Split) -> DataFrame:
        """Return the `training_rows` as `row_id`, `label` and an MLlib `_vector`, cached until the split is released.

        MLlib scans its input several times per fit. Lost cache partitions are recomputed from the materialized examples.
        """
        columns = ["row_id", "label", array_to_vector("features").alias("_vector")]
        return self._cached.get(
            (split, "vectors"),
            lambda: self.training_rows(split).select(columns).persist(),
        )

    def release(self, split: Split) -> None:
        """Unpersist the DataFrames cached for a split."""
        for view, cache_kind in product((self, self.compact), ("vectors", "rows")):
            if (cached_df := view._cached.pop((split, cache_kind))) is not None:
                cached_df.unpersist()

    def held_out_rows(self, split: Split) -> DataFrame:
        """Return a split's held-out rows, with the same preprocessing as its training rows."""
        return self._prepared(split, col("fold") == split.fold)

    def shared_pass(self, requests: Iterable[tuple[Split, object]]) -> SharedPass:
        """Group requests by split into a `SharedPass` that can be sent to executors."""
        by_split = defaultdict(list)
        for split, request in requests:
            by_split[split].append(request)
        widths = {
            split.task: self.examples.widths[split.task] + self._n_means
            for split in by_split
        }
        return SharedPass(
            widths,
            {split: self.preparation(split) for split in by_split},
            dict(by_split),
        )

    def expect_many_passes(self) -> None:
        """Materialize large datasets as batches to speed up repeated shared passes."""
        if self.examples.is_worth_copying:
            self._batches.store()

    def scan(
        self,
        work: SharedPass,
        batch_fn: BatchFunction,
        schema: str,
        held_out: bool = False,
    ) -> DataFrame:
        """Apply `batch_fn` to the batches from which `work.blocks` reads its training or `held_out` rows."""
        tasks = None if len(work.widths) == len(self.examples.widths) else work.widths
        fold = col("fold")
        fold_filter = (
            fold.isin(sorted({split.fold for split in work.requests}))
            if held_out
            else fold != HOLDOUT
        )
        return self._batches.map(batch_fn, schema, tasks, fold_filter)

    def totals(
        self, requests: Mapping[Hashable, tuple[Split, Statistic]]
    ) -> dict[Hashable, np.ndarray]:
        """Sum each statistic over the training rows of its split, all in one pass. Results are flat arrays."""
        if not requests:
            return {}
        indexed_requests = enumerate(requests.values())
        work = self.shared_pass(
            (split, (request_id, statistic))
            for request_id, (split, statistic) in indexed_requests
        )
        partials_df = self.scan(
            work, partial(_sum_statistics, work), _PARTIAL_SUMS_SCHEMA
        )
        if self.examples.n_partitions > _MAX_COLLECTED_PARTIALS:
            # Use a two-level tree aggregation so that no single task merges the partial sums of all partitions.
            shard = spark_partition_id() % math.isqrt(self.examples.n_partitions)
            partials_df = _merged(
                _merged(partials_df.withColumn("shard", shard), "request", "shard"),
                "request",
            )
        sums = _add_up(partials_df.toArrow().to_batches())
        return {key: sums[request_id] for request_id, key in enumerate(requests)}

    def _prepared(self, split: Split, condition: Column) -> DataFrame:
        return self.preparation(split).transform(
            self._rows_of(split.task).filter(condition)
        )

    def _rows_of(self, task: str) -> DataFrame:
        if self._means:
            return self.rows.filter(col("task") == task)
        return self.examples.rows_of(task).withColumn("fold", self._fold)

    def _n_numbers(self, split: Split) -> int:
        return self.examples.widths[split.task] - sum(self.examples.indicators)

    def _in_view(self, split: Split, with_indicators: bool) -> np.ndarray:
        indicator_counts = self.examples.indicators
        means_mask = [
            fold == split.fold and not (with_indicators and n)
            for n in indicator_counts
            for fold in self._mean_folds
        ]
        return np.array(
            [True] * self._n_numbers(split)
            + [with_indicators] * sum(indicator_counts)
            + means_mask
        )

    def _narrowed(
        self, get_feature_mask: Callable[[Split], np.ndarray]
    ) -> "FoldedExamples":
        view = copy.copy(self)
        view.compact, view._cached = view, KeyedCache()
        view.training_sets = {
            split: replace(
                training_set,
                preparation=training_set.preparation.narrowed(get_feature_mask(split)),
            )
            for split, training_set in self.training_sets.items()
        }
        return view


def _sum_statistics(
    work: SharedPass, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for rows, features, statistics in work.blocks(batches):
        for request_id, statistic in statistics:
            sums[request_id] += statistic(features, rows["label"].to_numpy()).ravel()
    return _to_record_batches(sums)


def _merged(partials_df: DataFrame, *keys: str) -> DataFrame:
    return partials_df.repartition(*keys).mapInArrow(
        lambda batches: _to_record_batches(_add_up(batches)), _PARTIAL_SUMS_SCHEMA
    )


def _add_up(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = defaultdict(float)
    for batch in batches:
        for request_id, total in zip(batch["request"].to_pylist(), batch["total"]):
            sums[request_id] += total.values.to_numpy()
    return sums


def _to_record_batches(sums: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    totals = pa.array(list(sums.values()), pa.list_(pa.float64()))
    yield pa.record_batch(
        {"request": pa.array(list(sums), pa.int32()), "total": totals}
    )
