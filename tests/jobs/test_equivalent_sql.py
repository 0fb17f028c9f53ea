"""Compare each job that has an equivalent SQL query against DuckDB on the test tables."""

from pathlib import Path

import duckdb
import pytest
from foldwise.plans.catalog import discover_all_jobs, load_equivalent_sql
from foldwise.plans.experiments import benchmarks, tunability
from tests.support.frames import assert_same_rows, job, read_csv_folder
from tests.support.tables import Tables

JOBS_WITH_SQL = [
    pytest.param(job_fn, marks=job(job_fn), id=name)
    for name, job_fn in discover_all_jobs().items()
    if load_equivalent_sql(job_fn)
]


@pytest.fixture(scope="module")
def tables(request, test_data) -> Tables:
    return Tables(Path(request.config.getoption("--tables") or test_data / "sf0.01"))


@pytest.fixture(scope="module")
def duck(tables):
    with duckdb.connect() as connection:
        for path in tables.folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("restated", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(restated, arrow_result, duck):
    assert_same_rows(
        arrow_result, duck.sql(load_equivalent_sql(restated)).to_arrow_table()
    )


@job(tunability.tunability_report)
def test_tunability_report_writes_fraction_partitions_and_defaults(result, written):
    partition_dirs = {path.name for path in (written / "report").glob("fraction=*")}
    assert partition_dirs == {f"fraction={fraction}" for fraction in result.fraction}
    defaults = read_csv_folder(written / "defaults").set_index(["model", "fraction"])
    assert dict(defaults.config_id) == dict(
        result.groupby(["model", "fraction"]).default_config_id.first()
    )
    assert defaults.params.str.startswith("{'").all()


@job(benchmarks.translate_bench_params)
def test_untranslated_settings_are_reported(written):
    assert "split_rule" in set(read_csv_folder(written / "untranslated").setting)
