import os
from pathlib import Path

import pytest

from foldwise.operators.relational import joins, quantiles
from foldwise.session import build_local_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of tables instead of on the built-in ones",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    if not request.config.getoption("--tables"):
        # Thousands of tiny jobs run faster with the JVM's optimizing JIT compiler disabled.
        conf["spark.driver.extraJavaOptions"] = (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        )
    session = build_local_session(os.cpu_count(), "6g", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the test tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths by disabling partition coalescing, broadcast joins and direct quantiles."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(quantiles, "MAX_DIRECT_ROWS", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
