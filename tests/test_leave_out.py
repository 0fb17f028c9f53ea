"""Check that statistics excluding each fold match those computed directly on the remaining rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from foldwise.operators.learning.configs import Split
from foldwise.operators.learning.examples import SINGLE_TASK, Examples, FeatureLayout
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.relational.leave_out import (
    medians_without_each,
    leave_one_out_modes,
)
from foldwise.operators.tables.sampling import HOLDOUT, fold_from_key
from foldwise.runtime import create_small_df

PARTS = [-1, 0, 1, 2]


@pytest.fixture(scope="module")
def local() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    folds = rng.integers(0, 3, 30_001)
    noise = rng.normal(size=30_001)
    groups = {
        "alike": (folds, noise),
        "drifting": (folds, noise + 5 * folds),
        None: (folds[:500], noise[:500].round()),
        "one part": ([1, 1, 2], [4.0, 7.0, np.nan]),
    }
    return pd.concat(
        pd.DataFrame({"group": name, "part": group_folds, "x": x})
        for name, (group_folds, x) in groups.items()
    )


@pytest.fixture(scope="module")
def table(spark, local):
    return spark.createDataFrame(pa.Table.from_pandas(local, preserve_index=False))


def compute_leave_out_stats(local: pd.DataFrame, statistic) -> dict:
    expected = {}
    for name, group in local.dropna(subset="x").groupby("group", dropna=False):
        remaining_values = (group.x[group.part != fold] for fold in PARTS)
        expected[None if pd.isna(name) else name] = [
            approx(statistic(x), rel=1e-12) if len(x) else None
            for x in remaining_values
        ]
    return expected


@pytest.mark.parametrize("is_large", [False, True])
def test_medians_are_exact(request, table, local, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    medians_df = medians_without_each(table, ["group"], "x", "part", PARTS, len(local))
    assert dict(medians_df.collect()) == compute_leave_out_stats(local, np.median)


def test_modes_break_ties_by_smallest_value(table, local):
    modes_df = leave_one_out_modes(table, ["group"], "x", "part", PARTS)
    assert dict(modes_df.collect()) == compute_leave_out_stats(
        local, lambda x: x.mode().min()
    )


def test_medians_do_not_explode_rows_per_fold(table, capsys):
    medians_without_each(table, ["group"], "x", "part", PARTS, 100).explain()
    assert "Generate" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "fill, expected",
    [
        ("median", [[20, 0], [2, 9], [3, 9]]),
        ("most_frequent", [[10, 0], [1, 9], [1, 9]]),
    ],
)
def test_each_split_is_imputed_from_its_own_training_rows(spark, fill, expected):
    records = [
        (0, 0, 1.0, 9.0),
        (1, 0, 10.0, None),
        (2, 1, 2.0, None),
        (3, 1, 30.0, np.inf),
        (4, 1, 3.0, None),
    ]
    df = create_small_df(spark, records, "row_id bigint, label int, a double, b double")
    data = FoldedExamples(
        Examples.of_table(df, FeatureLayout(["a", "b"])),
        fold_from_key("row_id", 2),
        fill,
    )
    assert [
        list(data.preparation(Split(SINGLE_TASK, fold)).fill)
        for fold in (0, 1, HOLDOUT)
    ] == expected
