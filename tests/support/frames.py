"""Shared pytest markers and DataFrame comparison helpers."""

import json
import math
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest


def job(function, **options):
    """Mark a test to receive the given job's output through the `result` fixture."""
    return pytest.mark.job(function=function, options=options)


def rows(df) -> list[tuple]:
    """Collect a Spark DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(folder.rglob("*.csv"))), ignore_index=True)


def read_json(path: Path):
    return json.loads(path.read_text())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-8, abs_tol=2e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second
