"""K-nearest-neighbour join between two large tables, without a cross join.

A sample of the indexed points partitions the space into cells of similar size. Each query first searches its own
cell to get an upper bound on the distance to its k-th neighbour, then searches only the other cells within
that radius. Cost scales roughly linearly with both tables as long as dimensionality is low.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from foldwise.functions.columns import map_lookup, aliased
from foldwise.functions.matrices import to_matrix
from foldwise.functions.numeric import COMPARISON_DECIMALS
from foldwise.operators.learning.boxes import Boxes, nearest_pairs
from foldwise.operators.learning.configs import FitSpec
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.relational.joins import Lookup
from foldwise.operators.relational.ordering import seeded_uniform, top_k
from foldwise.runtime import collect_bounded, materialize, get_target_parallelism

MAX_SPACES = 10_000
MAX_CELLS = 65_536
SAMPLE_PER_CELL = 24
QUERIES_PER_SHARD = 50_000
POINTS_PER_PART = 200_000

_QUERY_KEY = ["space", "row_id"]
_PARTITION_KEY = ["space", "cell", "shard", "part"]
_NEIGHBOUR_SCHEMA = (
    "space bigint, row_id bigint, neighbour_id bigint, label double, distance double"
)
_MINKOWSKI_P_BY_METRIC = {"manhattan": 1, "euclidean": 2}


def neighbour_sort_order() -> list[Column]:
    """Return the neighbour sort keys: distance rounded to nine decimals, with ties broken by the smaller id."""
    return [rint(col("distance") * 10.0**COMPARISON_DECIMALS), col("neighbour_id")]


def neighbour_vote(by_distance: bool = False) -> Column:
    """Return an aggregate expression for the mean label of a row's neighbours, optionally weighted by 1 / distance.

    If weighting is enabled and any neighbours are at distance 0, only those are averaged.
    """
    if not by_distance:
        return avg("label")
    inverse_distance = try_divide(lit(1.0), "distance")
    exact_match_mean = avg(when(col("distance") == 0, col("label")))
    return coalesce(
        exact_match_mean,
        F.sum(col("label") * inverse_distance) / F.sum(inverse_distance),
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """Spatial index of points partitioned into cells, supporting searches for up to `k` neighbours.

    Points and queries need an integer `row_id` and equal-length `features` with no missing values. An optional
    point `label` is included in the results. With an integer `space` on both sides, a query searches only its own space.
    """

    points: DataFrame
    cells: dict[int, Boxes]
    k: int

    @classmethod
    def build(cls, points: DataFrame, k: int) -> "NeighbourIndex":
        label = col("label") if "label" in points.columns else lit(None)
        # Among duplicate points, only the k with the smallest ids can ever be in the nearest k.
        # Sorting by a hash first avoids expensive array comparisons.
        hashed_df = _select_search_columns(
            points, label=label.cast("double")
        ).withColumn("hash", xxhash64("space", "features"))
        pruned_df = materialize(
            top_k(hashed_df, ["hash", "space", "features"], ["row_id"], k).drop(
                "hash", "position"
            )
        )
        cells = _build_spatial_index(pruned_df, k)
        return cls(materialize(_assign_cells(pruned_df, cells)), cells, k)

    def search(self, queries: DataFrame, p: float = 2, slack: float = 0.0) -> DataFrame:
        """Return each query's `k` nearest points by Minkowski distance of order `p`, or all if there are fewer.

        The result has a 1-based `position`, `neighbour_id`, `distance` and the neighbour's `label`. It is exact
        unless `slack` is positive, which prunes any region that cannot contain a point closer than
        the current best distance divided by `1 + slack`. This keeps high-dimensional searches fast.
        """
        queries = _select_search_columns(queries, radius=lit(math.inf))
        assigned_df = materialize(_assign_cells(queries, self.cells))
        candidates_df = materialize(
            self._nearest(self._search_cells(assigned_df, p, slack)).drop("position")
        )
        radii_df = candidates_df.groupBy(_QUERY_KEY).agg(
            F.max("distance").alias("radius")
        )
        bounded_df = assigned_df.drop("radius", "cell").join(radii_df, _QUERY_KEY)
        query_cells_df = materialize(
            _assign_cells(
                bounded_df,
                self.cells,
                partial(_find_other_cells_within_radius, p, slack),
            )
        )
        return self._nearest(
            candidates_df.union(self._search_cells(query_cells_df, p, slack))
        )

    def _nearest(self, found: DataFrame) -> DataFrame:
        return top_k(found, _QUERY_KEY, neighbour_sort_order(), self.k)

    def _search_cells(
        self, query_cells_df: DataFrame, p: float, slack: float
    ) -> DataFrame:
        """Search every queried cell, salting both sides to bound the group size.

        A cell's queries are hashed into shards and its points into parts, and each shard is cogrouped with each part.
        """

        def count_buckets(
            df: DataFrame, bucket_size: int, output_col: str
        ) -> DataFrame:
            return df.groupBy("space", "cell").agg(
                ceil(count("*") / bucket_size).alias(output_col)
            )

        shard_counts_df = count_buckets(query_cells_df, QUERIES_PER_SHARD, "shard")
        part_counts_df = count_buckets(self.points, POINTS_PER_PART, "part")
        bucket_counts = Lookup.of(
            shard_counts_df.join(part_counts_df, ["space", "cell"])
        )
        n_partitions = get_target_parallelism(query_cells_df.sparkSession)

        def salt_and_group(df: DataFrame, salt_col: str, other_salt_col: str):
            with_counts_df = bucket_counts.attach(df, ["space", "cell"], "inner")
            salted_df = with_counts_df.withColumn(
                salt_col, pmod(xxhash64("row_id"), salt_col)
            )
            replicated_df = salted_df.withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            return replicated_df.repartition(n_partitions, *_PARTITION_KEY).groupBy(
                _PARTITION_KEY
            )

        grouped_queries = salt_and_group(query_cells_df, "shard", "part")
        grouped_points = salt_and_group(self.points, "part", "shard")
        k = self.k
        return grouped_queries.cogroup(grouped_points).applyInArrow(
            lambda query_table, point_table: _search_cell(
                query_table, point_table, k, p, slack
            ),
            _NEIGHBOUR_SCHEMA,
        )


@dataclass(frozen=True)
class NeighbourModel:
    """Scores a row by averaging the labels of its nearest neighbours in the training set."""

    index: NeighbourIndex
    p: float
    by_distance: bool
    slack: float

    def with_score(self, df: DataFrame, output: str = "score") -> DataFrame:
        neighbours_df = self.index.search(df, self.p, self.slack)
        return df.join(
            neighbours_df.groupBy("row_id").agg(
                neighbour_vote(self.by_distance).alias(output)
            ),
            "row_id",
        )


def fit_neighbours(data: FoldedExamples, fit: FitSpec) -> NeighbourModel:
    """Index the training rows and return a k-NN model that uses `n_neighbors` neighbours."""
    params = fit.config.params
    index = NeighbourIndex.build(
        data.training_rows(fit.split), int(params.get("n_neighbors", 5))
    )
    p = _MINKOWSKI_P_BY_METRIC.get(params.get("metric"), params.get("p", 2))
    return NeighbourModel(
        index, p, params.get("weights") == "distance", params.get("slack", 0.0)
    )


def _select_search_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    space = col("space") if "space" in rows.columns else lit(0)
    key_columns = aliased(
        space=space.cast("bigint"), row_id=col("row_id").cast("bigint")
    )
    return rows.select(*key_columns, "features", *aliased(**extra_columns))


def _build_spatial_index(points: DataFrame, k: int) -> dict[int, Boxes]:
    """Partition each space into cells of at least `k` points, using a sample whose size is bounded by `MAX_CELLS`."""
    space_stats = collect_bounded(
        points.groupBy("space").agg(count("*"), F.max(size("features"))),
        "search spaces",
        MAX_SPACES,
    )
    if not space_stats:
        return {}
    target_cell_counts = {
        space: min(math.sqrt(n_points) / 24, MAX_CELLS / len(space_stats))
        for space, n_points, _ in space_stats
    }
    sample_fractions = {
        space: target_cell_counts[space] * SAMPLE_PER_CELL / n_points
        for space, n_points, _ in space_stats
    }
    is_sampled = seeded_uniform("row_id", seed=0) < map_lookup(
        "space", sample_fractions
    )
    sample = points.filter(is_sampled).toArrow().sort_by("row_id")
    coordinates = to_matrix(
        sample["features"], max(n_features for _, _, n_features in space_stats)
    )
    spaces = sample["space"].to_numpy()
    return {
        space: Boxes.around(
            coordinates[spaces == space], SAMPLE_PER_CELL, k, tight=False
        )
        for space in target_cell_counts
    }


def _find_containing_cells(
    boxes: Boxes, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(block)), boxes.home(to_matrix(block["features"]))


def _find_other_cells_within_radius(
    p: float, slack: float, boxes: Boxes, block: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    return boxes.others_in_reach(
        to_matrix(block["features"]), block["radius"].to_numpy(), p, slack
    )


def _assign_cells(
    rows: DataFrame,
    cells: dict[int, Boxes],
    find_cells: Callable = _find_containing_cells,
) -> DataFrame:
    """Add a `cell` column, emitting each row once for every cell that `find_cells` returns for it."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = batch["space"].to_numpy()
            for space in sorted(cells.keys() & set(spaces.tolist())):
                space_batch = batch.filter(spaces == space)
                row_indices, cell_ids = find_cells(cells[space], space_batch)
                yield space_batch.take(row_indices).append_column(
                    "cell", pa.array(cell_ids)
                )

    return rows.mapInArrow(
        assign_batches, f"{rows.schema.toNullable().toDDL()}, cell bigint"
    )


def _search_cell(
    queries: pa.Table, points: pa.Table, k: int, p: float, slack: float
) -> pa.Table:
    points = points.sort_by("row_id")
    query_matrix = to_matrix(queries["features"])
    point_matrix = to_matrix(points["features"])
    pairs = nearest_pairs(
        query_matrix, queries["radius"].to_numpy(), point_matrix, k, p, slack
    )
    query_indices, neighbour_indices, distances = map(np.concatenate, zip(*pairs))
    neighbour_columns = {
        "neighbour_id": points["row_id"].take(neighbour_indices),
        "label": points["label"].take(neighbour_indices),
    }
    return pa.table(
        {name: queries[name].take(query_indices) for name in _QUERY_KEY}
        | neighbour_columns
        | {"distance": distances}
    )
