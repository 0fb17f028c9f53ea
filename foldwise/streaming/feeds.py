"""Helpers for streaming Parquet files as they arrive in a directory."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foldwise.sources.storage import glob_paths

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def backfill(
    df: DataFrame, staging_dir: str, schema: StructType | str, n_batches: int = 3
) -> DataFrame:
    """Replay a static table as a stream of about `n_batches` micro-batches to backfill a streaming job.

    The rows are copied unchanged to `staging_dir`, unless a previous run has already staged them.
    """
    spark = df.sparkSession
    columns = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    rows_per_file = max(math.ceil(df.count() / n_batches), 1)
    df.select(columns).write.option("maxRecordsPerFile", rows_per_file).mode(
        "ignore"
    ).parquet(staging_dir)
    n_files = len(glob_paths(spark, f"{staging_dir}/*.parquet"))
    if n_files == 0:
        raise RuntimeError(
            f"{staging_dir} holds no finished copy of the table; start from a new folder."
        )
    return read_file_stream(spark, staging_dir, schema, math.ceil(n_files / n_batches))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer key, keeping the first occurrence.

    No watermark is set because duplicates can arrive arbitrarily late; the state holds one entry per key.
    """
    return stream.dropDuplicates([key])


def start(writer: DataStreamWriter, base_dir: str, follow: bool) -> StreamingQuery:
    """Start a query that checkpoints under `base_dir`. Unless `follow` is set, it stops once caught up.

    State grows with the number of keys, so it is kept on disk in RocksDB unless another state store is configured.
    """
    conf = writer._spark.conf
    if conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    writer = writer.option("checkpointLocation", f"{base_dir}/progress")
    return (writer if follow else writer.trigger(availableNow=True)).start()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that passes each micro-batch's changed rows to `process_batch`."""
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
