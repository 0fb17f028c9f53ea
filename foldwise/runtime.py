"""Runtime utilities for all jobs: the shared directory, checkpointing, bounded collects and concurrency."""

import tempfile
import threading
from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_COLLECTED_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 12
# MLlib caches a few hundred bytes per training row for each running fit.
CACHED_ROWS_PER_CORE = 600_000

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="foldwise-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so later reads avoid recomputation and survive executor loss."""
    get_shared_dir(df.sparkSession)
    # Renaming gives the checkpointed columns new expression IDs. Without that, Spark 4.1 can fail to plan
    # a union of checkpoints derived from the same table.
    columns = df.columns
    return (
        df.toDF(*(f"_stored_{index}" for index in range(len(columns))))
        .checkpoint()
        .toDF(*columns)
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a compute-heavy stage, regardless of its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


def collect_bounded(
    df: DataFrame, what: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a table of statistics or settings to the driver, raising ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {what}, but found more.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local tuples via Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_job_concurrency(spark: SparkSession, n_rows: int) -> int:
    """Return how many jobs caching `n_rows` each should run concurrently. The minimum is two, to reduce idle time."""
    cache_capacity = spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE
    return min(max(cache_capacity // max(n_rows, 1), 2), MAX_CONCURRENT_JOBS)


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Map `function` over `items` in a thread pool, so their Spark jobs run concurrently on the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class KeyedCache:
    """Thread-safe cache of lazily computed values. Concurrent requests for a key block on a single computation."""

    def __init__(self):
        self._locks: dict[Hashable, threading.Lock] = {}
        self._values = {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = compute()
            return self._values[key]

    def pop(self, key: Hashable):
        """Evict `key` and return its value, or None if it is not cached."""
        with self._locks.setdefault(key, threading.Lock()):
            return self._values.pop(key, None)
