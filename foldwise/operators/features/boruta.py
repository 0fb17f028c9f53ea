"""Boruta all-relevant feature selection using shadow features (Kursa and Rudnicki, 2010)."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from foldwise.functions.matrices import matrix_to_list_array, to_matrix
from foldwise.functions.tails import binomial_tail
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.fitting import FULL_TABLE_SPLIT
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.tables.sampling import DEFAULT_SEED
from foldwise.runtime import map_concurrently, materialize, create_small_df

FOREST_DEPTH = 5


@dataclass
class _HitCounter:
    """A feature's hit count across the forests fitted while it was tentative."""

    level: float
    forests: int = 0
    hits: int = 0

    def decision(self) -> str:
        if binomial_tail(self.hits, self.forests) <= self.level:
            return "confirmed"
        return (
            "rejected"
            if binomial_tail(self.forests - self.hits, self.forests) <= self.level
            else "tentative"
        )

    def could_be_decided_after(self, extra_forests: int) -> bool:
        majority_count = max(self.hits, self.forests - self.hits)
        return (
            binomial_tail(majority_count + extra_forests, self.forests + extra_forests)
            <= self.level
        )


def boruta(
    df: DataFrame,
    columns: Sequence[str],
    max_forests: int = 20,
    alpha: float = 0.05,
    n_trees: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run Boruta and return one row per column with its `hits`, `decision` and `selected` flag.

    A feature scores a hit when its importance exceeds that of every shadow feature. Decisions use binomial
    tests at `alpha`, Bonferroni-corrected for the number of columns. Forests up to the next possible decision
    are independent, so they are fitted concurrently.
    """
    data = FoldedExamples(Examples.of_table(df, FeatureLayout(columns)), fill="median")
    rows = materialize(data.training_rows(FULL_TABLE_SPLIT))
    counters = [_HitCounter(alpha / len(columns)) for _ in columns]
    n_fitted = 0
    while n_fitted < max_forests and (
        tentative := [
            counter for counter in counters if counter.decision() == "tentative"
        ]
    ):
        active_positions = [
            position
            for position, counter in enumerate(counters)
            if counter.decision() != "rejected"
        ]
        batch_size = 1
        while n_fitted + batch_size < max_forests and not any(
            counter.could_be_decided_after(batch_size) for counter in tentative
        ):
            batch_size += 1
        seeds = range(seed + n_fitted, seed + n_fitted + batch_size)
        hits = np.sum(
            map_concurrently(
                df.sparkSession,
                partial(_beats_shadow_features, rows, active_positions, n_trees),
                seeds,
            ),
            axis=0,
        )
        for position, count in zip(active_positions, hits.tolist()):
            if counters[position].decision() == "tentative":
                counters[position].forests += batch_size
                counters[position].hits += count
        n_fitted += batch_size

    decisions = [counter.decision() for counter in counters]
    decision_to_select = "confirmed" if "confirmed" in decisions else "tentative"
    report = [
        (name, counter.forests, counter.hits, decision, decision == decision_to_select)
        for name, counter, decision in zip(columns, counters, decisions)
    ]
    schema = (
        "column_name string, rounds int, hits int, decision string, selected boolean"
    )
    return create_small_df(df.sparkSession, report, schema)


def _beats_shadow_features(
    rows: DataFrame, positions: Sequence[int], n_trees: int, seed: int
) -> np.ndarray:
    """Fit one forest and return a mask of the features that are more important than every shadow feature."""

    def add_shadow_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Examples are stored in hash partitions of bounded size, so permuting within each partition is enough.
        if partition_batches := list(batches):
            partition = pa.Table.from_batches(partition_batches)
            features = to_matrix(partition["features"])[:, positions]
            shadow_features = np.random.default_rng(
                [seed, abs(partition["row_id"][0].as_py())]
            ).permuted(features, axis=0)
            augmented_features = matrix_to_list_array(
                np.hstack([features, shadow_features])
            )
            yield from pa.table(
                {"label": partition["label"], "features": augmented_features}
            ).to_batches()

    augmented_df = rows.select("row_id", "label", "features").mapInArrow(
        add_shadow_features, "label double, features array<double>"
    )
    training_df = materialize(
        augmented_df.withColumn("features", array_to_vector("features"))
    )
    forest = RandomForestRegressor(
        numTrees=n_trees, maxDepth=FOREST_DEPTH, featureSubsetStrategy="sqrt", seed=seed
    )
    importances, shadow_importances = np.split(
        forest.fit(training_df).featureImportances.toArray(), 2
    )
    return importances > shadow_importances.max()
