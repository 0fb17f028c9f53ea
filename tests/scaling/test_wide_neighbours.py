"""High-dimensional nearest-neighbour search stays exact while pruning most distance computations."""

import numpy as np
import pytest

from foldwise.operators.learning import boxes


def search(queries: np.ndarray, points: np.ndarray, p: float) -> list:
    pairs = boxes.nearest_pairs(
        queries, np.full(len(queries), np.inf), points, 3, p, 0.0
    )
    _, neighbours, _ = map(np.concatenate, zip(*pairs))
    return neighbours.reshape(-1, 3).tolist()


@pytest.mark.parametrize("p", [1, 2, 3, 4, 6])
@pytest.mark.parametrize("offset", [0, 1e6])
def test_high_dimensional_search_is_exact_with_ties_and_large_offsets(p, offset):
    queries, points = np.split(
        np.random.default_rng(0).normal(size=(2_050, 20)).round() + offset, [50]
    )
    distances = boxes.norms(queries[:, None, :] - points, p).round(9)
    assert search(queries, points, p) == distances.argsort(stable=True)[:, :3].tolist()


def test_high_dimensional_search_prunes_most_pairs(monkeypatch):
    distance_counts = []

    def spy_norms(differences, p, norms=boxes.norms):
        distance_counts.append(differences.size // differences.shape[-1])
        return norms(differences, p)

    monkeypatch.setattr(boxes, "norms", spy_norms)
    search(*np.split(np.random.default_rng(0).normal(size=(4_050, 20)), [50]), p=4)
    assert sum(distance_counts) < 50 * 4_000 / 5
