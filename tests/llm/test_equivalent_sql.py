"""Compare corpus jobs with their brute-force SQL equivalents, run in DuckDB on the stored tables."""

from pathlib import Path

import duckdb
import pytest

from foldwise.llm import queries
from foldwise.plans.catalog import load_equivalent_sql
from tests.support.frames import assert_same_rows

QUERIES_WITH_SQL = [
    queries.quality_verdicts,
    queries.jaccard_components,
    queries.substring_dedup,
    queries.suffix_array_dedup,
]


@pytest.mark.parametrize("restated", QUERIES_WITH_SQL)
def test_job_matches_equivalent_sql(request, spark, test_data, restated):
    data_dir = Path(request.config.getoption("--tables") or test_data / "sf0.01")
    with duckdb.connect() as conn:
        for table_name in ("documents", "labels"):
            conn.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
                table_name
            )
        expected = conn.sql(load_equivalent_sql(restated)).to_arrow_table()
    assert_same_rows(restated(spark, str(data_dir)).toArrow(), expected)
