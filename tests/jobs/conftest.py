"""Runs the jobs that a module's tests name in their `job` marks, a few at a time, and hands out the results."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest

from tests.support import made_up
from tests.support.tables import Tables

CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> Tables:
    given = request.config.getoption("--tables")
    return Tables(
        Path(given)
        if given
        else made_up.write_tables(tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="module")
def runs(request, spark, tables, tmp_path_factory):
    def run(job, folder: Path, options: dict):
        if "output_dir" in inspect.signature(job).parameters:
            options = {"output_dir": str(folder), **options}
        return job(spark, str(tables.folder), **options).toArrow()

    marks = [
        item.get_closest_marker("job")
        for item in request.session.items
        if item.module is request.module
    ]
    options = {
        mark.kwargs["function"]: mark.kwargs["options"] for mark in marks if mark
    }
    folders = {job: tmp_path_factory.mktemp(job.__name__) for job in options}
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        yield {
            job: (pool.submit(run, job, folders[job], options[job]), folders[job])
            for job in options
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def arrow_result(request, runs):
    return runs[request.node.get_closest_marker("job").kwargs["function"]][0].result()


@pytest.fixture
def result(arrow_result) -> pd.DataFrame:
    """What the test's job returned."""
    return arrow_result.to_pandas()


@pytest.fixture
def written(request, runs, arrow_result) -> Path:
    """The folder into which the test's job wrote."""
    return runs[request.node.get_closest_marker("job").kwargs["function"]][1]
