"""Incrementally update a table of search records as the searches overwrite their result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators.relational.reshape import union_all
from foldwise.runtime import materialize
from foldwise.sources.result_files import extract_records, get_latest_versions
from foldwise.streaming.feeds import for_each_batch, start
from foldwise.streaming.upserts import UpsertTable

VERSION_SCHEMA = "file_path string, written_at timestamp_ntz, body string"
RECORD_SCHEMA = "file_path string, iteration int, written_at timestamp_ntz, header string, record string"
# Each stored version gets a marker row with this iteration, so versions with no records are still tracked.
_VERSION_MARKER = 0


class ResultRecords:
    """Maintains the records of each result file's latest version, even when versions arrive out of order."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._table = UpsertTable(
            spark, f"{base_dir}/records", ["file_path"], RECORD_SCHEMA
        )

    def consume(self, versions: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start merging a stream of file versions."""
        return start(for_each_batch(versions, self.merge), self._folder, follow)

    def merge(self, versions: DataFrame, batch_id: int) -> None:
        """Upsert file versions, replacing all rows of a file if its incoming version is newer than the stored one."""
        stored_markers = self._table.read(only=col("iteration") == _VERSION_MARKER)
        stored_versions = stored_markers.select(
            "file_path", col("written_at").alias("stored_at")
        )
        new_versions = materialize(
            get_latest_versions(versions)
            .join(stored_versions, "file_path", "left")
            .filter(col("stored_at").isNull() | (col("written_at") > col("stored_at")))
            .drop("stored_at")
        )
        markers = new_versions.select(
            "file_path", "written_at", lit(_VERSION_MARKER).alias("iteration")
        )
        records = extract_records(new_versions).withColumnRenamed(
            "record_no", "iteration"
        )
        self._table.replace(union_all([records, markers]), batch_id)

    def read(self) -> DataFrame:
        """Return one row per unparsed record, with its 1-based `iteration` and its file's unparsed `header`."""
        return self._table.read().filter(col("iteration") != _VERSION_MARKER)
