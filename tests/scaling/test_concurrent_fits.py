"""Test that large fits run with limited concurrency so their cached data fits in memory."""

import time

from foldwise import runtime
from foldwise.operators.learning import families
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import build_fit_specs
from foldwise.operators.tables.sampling import fold_from_key


def test_all_large_fits_run_at_most_two_at_a_time(table, monkeypatch):
    running, concurrency_levels = set(), []

    def slow_fit(_data, fit):
        running.add(fit)
        time.sleep(0.1)
        concurrency_levels.append(len(running))
        running.remove(fit)

    monkeypatch.setitem(families.SEPARATE_FAMILIES, "tree", slow_fit)
    monkeypatch.setattr(runtime, "CACHED_ROWS_PER_CORE", 1)
    data = FoldedExamples(
        Examples.of_table(table, FeatureLayout(["full"])), fold_from_key("row_id", 6)
    )
    families.try_fit_all(
        data, build_fit_specs(data.validation_splits(), [Config("tree", "tree")])
    )
    assert len(concurrency_levels) == 6 and max(concurrency_levels) <= 2
