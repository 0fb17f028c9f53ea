"""Features derived from k-means clustering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_position,
    col,
    lit,
    xxhash64,
)

from foldwise.functions.numeric import euclidean_distance
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.fitting import FULL_TABLE_SPLIT
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.preparation import Preparation
from foldwise.operators.tables.sampling import DEFAULT_SEED

MAX_ITERATIONS = 20


def choose_cluster_count(n_rows: int) -> int:
    """Return the default cluster count, `floor(8 * log10(n_rows))` clamped to [2, 15]."""
    return min(max(math.floor(8 * math.log10(n_rows)), 2), 15)


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centroids in the median-imputed, standardized feature space."""

    layout: FeatureLayout
    preparation: Preparation
    centres: np.ndarray

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the array of `distances` to all centroids and the nearest `cluster`, breaking ties by lowest index."""
        return (
            self.preparation.transform(
                df.withColumn("features", self.layout.features())
            )
            .withColumn(
                "distances",
                array(
                    *(
                        euclidean_distance("features", centroid)
                        for centroid in self.centres
                    )
                ),
            )
            .withColumn(
                "cluster",
                (array_position("distances", array_min("distances")) - 1).cast("int"),
            )
            .drop("features")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `cluster` and one distance column per centroid."""
        distance_columns = {
            f"cluster_{index}_distance": col("distances")[index]
            for index in range(len(self.centres))
        }
        return self.locate(df).withColumns(distance_columns).drop("distances")


def fit_clusters(
    df: DataFrame,
    columns: Sequence[str],
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> ClusterModel:
    """Fit k-means, or use the distinct points as centroids if there are at most `k` of them."""
    layout = FeatureLayout(list(columns))
    data = FoldedExamples(Examples.of_table(df, layout, label=lit(0)), fill="median")
    k = k or choose_cluster_count(data.training_sets[FULL_TABLE_SPLIT].n_rows)
    points = data.training_rows(FULL_TABLE_SPLIT).select("features")
    centroids = _collect_distinct_if_few(points, k)
    if centroids is None:
        vectors = points.select(array_to_vector("features").alias("features"))
        centroids = (
            KMeans(k=k, maxIter=MAX_ITERATIONS, tol=1e-3, seed=seed)
            .fit(vectors)
            .clusterCenters()
        )
    return ClusterModel(layout, data.preparation(FULL_TABLE_SPLIT), np.array(centroids))


def _collect_distinct_if_few(points: DataFrame, k: int) -> list[list[float]] | None:
    """Collect the distinct points, or return None if there are more than `k`.

    An approximate distinct count rules out most tables without shuffling their rows.
    """
    if points.agg(approx_count_distinct(xxhash64("features"))).collect()[0][0] > 4 * k:
        return None
    distinct_points = sorted(
        point for (point,) in points.distinct().limit(k + 1).collect()
    )
    return distinct_points if len(distinct_points) <= k else None
