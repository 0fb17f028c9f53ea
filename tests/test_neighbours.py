"""Compare the nearest-neighbour join with brute-force search on data with ties, duplicates and outliers."""

import numpy as np
import pyarrow as pa
import pytest

from foldwise.functions.matrices import matrix_to_list_array
from foldwise.operators.features.neighbour_imputation import impute_from_neighbours
from foldwise.operators.learning import neighbours
from foldwise.operators.learning.neighbours import NeighbourIndex
from foldwise.runtime import create_small_df
from tests.support import brute_force
from tests.support.frames import rows


def generate_edge_case_points(seed: int, n: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = np.column_stack(
        [rng.integers(0, 4, n), rng.standard_cauchy((n, 2)).round(1)]
    )
    points[rng.random(n) < 1 / 3] = [1, 0.5, 0.5]
    return points


def create_points_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table(
            {"row_id": np.arange(len(points)), "features": matrix_to_list_array(points)}
        )
    )


@pytest.fixture(scope="module")
def index(spark):
    return NeighbourIndex.build(
        create_points_df(spark, generate_edge_case_points(0, 20_000)), k=4
    )


def test_index_stores_at_most_k_duplicates_per_point(index):
    cell_sizes = [size for _, size in index.points.groupBy("cell").count().collect()]
    assert len(cell_sizes) >= 4 and sum(cell_sizes) < 14_000 and max(cell_sizes) < 6_000


@pytest.mark.parametrize("p", [1, 2, 3])
def test_neighbours_are_exact_when_skewed_cell_is_sharded(spark, index, monkeypatch, p):
    def search_with_size_limit(
        queries, points, *args, original_search=neighbours._search_cell
    ):
        if len(points) > 1_700:
            raise MemoryError("A task got more than its part of a cell.")
        return original_search(queries, points, *args)

    monkeypatch.setattr(neighbours, "QUERIES_PER_SHARD", 50)
    monkeypatch.setattr(neighbours, "POINTS_PER_PART", 1_500)
    monkeypatch.setattr(neighbours, "_search_cell", search_with_size_limit)
    queries = generate_edge_case_points(1, 600)
    actual = (
        index.search(create_points_df(spark, queries), p)
        .toPandas()
        .pivot(index="row_id", columns="position")
    )
    exact_distances = brute_force.distances(
        queries, generate_edge_case_points(0, 20_000), p
    )
    expected_ids = exact_distances.round(9).argsort(axis=1, stable=True)[:, :4]
    assert (actual.neighbour_id.to_numpy() == expected_ids).all()
    assert np.allclose(
        actual.distance, np.take_along_axis(exact_distances, expected_ids, axis=1)
    )


@pytest.mark.parametrize("n_points", [0, 2])
def test_search_returns_all_points_when_index_has_fewer_than_k(spark, n_points):
    index = NeighbourIndex.build(
        create_points_df(spark, np.zeros((2, 1))).limit(n_points), k=5
    )
    neighbours_df = index.search(create_points_df(spark, np.ones((1, 1)))).select(
        "position", "neighbour_id", "distance"
    )
    assert rows(neighbours_df) == [(1, 0, 1.0), (2, 1, 1.0)][:n_points]


def test_imputation_compares_rows_on_shared_non_null_features(spark):
    schema = "row_id long, a double, b double, c double, value double"
    donors = [
        (1, 0.0, None, None, 10.0),
        (2, 2.0, 0.0, None, 20.0),
        (3, None, 2.0, None, 60.0),
        (4, None, None, 1.0, None),
    ]
    recipients = [
        (1, 0.1, 5.0, 1.0, None),
        (2, None, 0.2, None, None),
        (3, None, None, 1.0, None),
        (4, 0.0, 0.0, 0.0, 7.0),
    ]
    imputed_df = impute_from_neighbours(
        create_small_df(spark, donors, schema),
        create_small_df(spark, recipients, schema),
        "value",
        ["a", "b", "c"],
        k=1,
    )
    assert rows(imputed_df) == [
        (1, 10.0, "neighbours"),
        (2, 20.0, "neighbours"),
        (3, 30.0, "mean"),
        (4, 7.0, "own"),
    ]
