"""Upserts for Parquet tables: each batch replaces all existing rows for the keys it contains."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from foldwise.operators.relational.joins import join_lookup
from foldwise.runtime import create_small_df
from foldwise.sources.storage import glob_paths, write_text
from foldwise.sources.tables import write_table

_COMMIT_MARKER = "_COMMITTED"


class _Commit(NamedTuple):
    batch_id: int
    is_snapshot: bool
    folder: str


class UpsertTable:
    """A merge-on-read table: each batch writes only its own rows, and reads resolve each key to its latest batch.

    Write cost therefore scales with batch size, not table size. Every `snapshot_every` batches the table is
    compacted into a full snapshot, after which earlier directories are no longer read and can be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        snapshot_every: int = 50,
    ):
        self._spark = spark
        self._folder = path
        self._key = list(key)
        self._schema = schema
        self._snapshot_every = snapshot_every

    def has_batch(self, batch_id: int) -> bool:
        return any(commit.batch_id >= batch_id for commit in self._live_commits())

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, so replaying it after a restart is a no-op."""
        if self.has_batch(batch_id):
            return
        commit_type = "changes"
        if len(self._live_commits()) >= self._snapshot_every:
            unchanged_df = join_lookup(
                self.read(), df.select(self._key).distinct(), self._key, "left_anti"
            )
            commit_type = "snapshot"
            df = df.unionByName(unchanged_df)
        commit_dir = (
            f"{self._folder}/{batch_id:010d}-{commit_type}-{uuid.uuid4().hex[:12]}"
        )
        write_table(df.withColumn("_batch", lit(batch_id).cast("bigint")), commit_dir)
        write_text(self._spark, f"{commit_dir}/{_COMMIT_MARKER}", "")

    def read(self, only: Column | None = None) -> DataFrame:
        """Return the current rows. The optional `only` filter must match at least one row per key in each batch."""
        commit_dirs = [commit.folder for commit in self._live_commits()]
        if not commit_dirs:
            return create_small_df(self._spark, [], self._schema)
        df = self._spark.read.schema(f"{self._schema}, _batch bigint").parquet(
            *commit_dirs
        )
        df = df if only is None else df.filter(only)
        if len(commit_dirs) > 1:
            latest_batches = df.groupBy(self._key).agg(F.max("_batch").alias("_batch"))
            df = join_lookup(df, latest_batches, [*self._key, "_batch"], "left_semi")
        return df.drop("_batch")

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot and all subsequent commits."""
        commits = []
        for marker_path in glob_paths(
            self._spark, f"{self._folder}/*/{_COMMIT_MARKER}"
        ):
            commit_dir = marker_path.removesuffix(f"/{_COMMIT_MARKER}")
            batch_id, commit_type, _ = commit_dir.rpartition("/")[2].split("-")
            commits.append(
                _Commit(int(batch_id), commit_type == "snapshot", commit_dir)
            )
        snapshot_batch_id = max(
            (commit.batch_id for commit in commits if commit.is_snapshot), default=0
        )
        return sorted(
            commit for commit in commits if commit.batch_id >= snapshot_batch_id
        )
