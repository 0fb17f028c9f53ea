"""Read and write results in a job's output directory."""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.runtime import map_concurrently, get_shared_dir
from foldwise.sources.storage import exists, move, write_text
from foldwise.sources.tables import read_table, write_table

INCOMING, EARLIER = "_incoming", "_earlier"


class JobOutput:
    """Manages a job's outputs, each stored by name under `output_dir`.

    Tables are plain directories that any reader can open. A rerun replaces a table without deleting data: it
    writes to a staging path first, then archives the previous version under `_earlier` and swaps in the new one.
    Without `output_dir`, each run gets a new directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str = "job"):
        self.spark = spark
        self.folder = (
            output_dir or f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self,
        df: DataFrame,
        name: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and read it back, so downstream operations do not recompute it."""
        target_path = self.path(name)
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        is_rerun = exists(self.spark, target_path)
        write_path = (
            self.path(f"{INCOMING}/{name}/{run_id}") if is_rerun else target_path
        )
        write_table(
            df.coalesce(1) if df.isLocal() else df,
            write_path,
            file_format,
            partition_by,
        )
        if is_rerun:
            move(self.spark, target_path, self.path(f"{EARLIER}/{name}/{run_id}"))
            move(self.spark, write_path, target_path)
        return self.read(name, file_format, df.schema)

    def read(
        self, name: str, file_format: str = "parquet", schema: StructType | None = None
    ) -> DataFrame:
        """Read the latest fully written version of the named table."""
        return read_table(self.spark, self.path(name), file_format, schema)

    def tables(
        self, file_format: str = "parquet", /, **dfs: DataFrame
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently, using each keyword as the table name."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.table(dfs[name], name, file_format), dfs
        )
        return dict(zip(dfs, saved_dfs))

    def document(self, content: object, name: str) -> None:
        """Write a small list or dictionary as a single JSON file."""
        write_text(
            self.spark,
            self.path(name),
            json.dumps(content, indent=2, ensure_ascii=False) + "\n",
        )
