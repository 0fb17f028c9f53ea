"""Anomaly detection with an isolation forest (Liu, Ting and Zhou, 2008)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from foldwise.functions.matrices import map_matrix, to_matrix
from foldwise.operators.learning.examples import FeatureLayout
from foldwise.operators.relational.ordering import ordered_scan
from foldwise.operators.tables.imputation import Imputer, fit_imputer
from foldwise.operators.tables.sampling import DEFAULT_SEED, random_rows
from foldwise.runtime import materialize, create_small_df


@dataclass(frozen=True)
class IsolationForest:
    """Equal-depth isolation trees, one per array row. The root is node 1; node i has children 2i and 2i + 1.

    Branches that end early are padded with infinite split thresholds, so every row reaches the last level,
    where `path_lengths` stores its adjusted path length.
    """

    imputer: Imputer
    sample_size: int
    axes: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    def anomaly_scores(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's `anomaly_score` in (0, 1]; higher is more anomalous."""
        features = FeatureLayout(list(self.imputer.numbers)).features()
        score = map_matrix(self._scores, features, "double")
        return self.imputer.transform(df).select(key, score.alias("anomaly_score"))

    def _scores(self, features: np.ndarray) -> np.ndarray:
        n_leaves = self.path_lengths.shape[1]
        row_offsets = np.arange(len(features)) * features.shape[1]
        total_path_length = np.zeros(len(features))
        for split_features, thresholds, path_lengths in zip(
            self.axes, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(features), dtype=np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    features.take(row_offsets + split_features[nodes])
                    > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (
            -total_path_length
            / len(self.axes)
            / max(_expected_path_length(self.sample_size), 1)
        )


def fit_isolation_forest(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> IsolationForest:
    """Fit each tree on its own random sample of the median-imputed rows.

    One pass draws a pool with enough rows for all trees, and every tree then samples from the pool.
    """
    imputer = fit_imputer(df, columns).or_zero()
    features_df = imputer.transform(df).select(
        key, FeatureLayout(columns).features().alias("features")
    )
    pool = materialize(random_rows(features_df, key, n_trees * sample_size, seed))
    pool_size = pool.count()
    rng = np.random.default_rng(seed)
    sample_size = min(sample_size, pool_size)
    sample_positions = [
        (tree_id, rng.choice(pool_size, sample_size, replace=False) + 1)
        for tree_id in range(n_trees)
    ]
    positions_df = create_small_df(
        df.sparkSession, sample_positions, "tree int, positions array<bigint>"
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        arrays = _grow_tree(
            to_matrix(sample.sort_by("position")["features"]),
            np.random.default_rng([seed, tree_id]),
        )
        return pa.table(
            [[tree_id], *([array] for array in arrays)],
            names=["tree", "axes", "cuts", "path_lengths"],
        )

    trees = (
        pool.join(
            positions_df.select("tree", explode("positions").alias("position")),
            "position",
        )
        .groupBy("tree")
        .applyInArrow(
            fit_tree,
            "tree bigint, axes array<bigint>, cuts array<double>, path_lengths array<double>",
        )
    )
    arrays = trees.toArrow().sort_by("tree").drop_columns("tree").columns
    return IsolationForest(imputer, sample_size, *map(to_matrix, arrays))


def flag_most_anomalous(scores: DataFrame, key: str, percent: float = 2) -> DataFrame:
    """Flag the top `percent` of rows by anomaly score (rounded down) as `removed`, breaking ties by smallest key."""
    ranked = ordered_scan(materialize(scores), [], [desc("anomaly_score"), key])
    return ranked.select(
        *scores.columns,
        (col("position") * 100 <= col("group_rows") * percent).alias("removed")
    )


def _grow_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    n_leaves = 2**max_depth
    split_features = np.zeros(n_leaves, dtype=np.int64)
    thresholds = np.full(n_leaves, np.inf)
    path_lengths = np.zeros(n_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        splittable = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == max_depth or not splittable.size:
            path_lengths[(node << (max_depth - depth)) - n_leaves] = (
                depth + _expected_path_length(len(rows))
            )
            continue
        split_features[node] = rng.choice(splittable)
        values = rows[:, split_features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        is_above = values > thresholds[node]
        stack += [
            (2 * node, depth + 1, rows[~is_above]),
            (2 * node + 1, depth + 1, rows[is_above]),
        ]
    return split_features, thresholds, path_lengths


def _expected_path_length(n_rows: int) -> float:
    """Return the average path length in an isolation tree built on `n_rows` rows."""
    if n_rows <= 2:
        return max(n_rows - 1, 0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
