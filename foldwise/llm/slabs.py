"""Corpus-wide hash lookups over small, hash-partitioned batches of documents (slabs).

Duplicate detection has to check billions of hashes for other occurrences. One row per hash would shuffle
several times the corpus size, and frequent hashes would cause skew. Instead, documents are partitioned into
slabs of a few megabytes. Each slab sends every distinct hash once, in batched messages, to the bucket that
owns it, and the buckets send batched responses back. Within a query Spark reuses the shuffle that partitions
the texts, so they cross the network only once regardless of the number of lookup rounds.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from foldwise.llm.frames import use_small_batches
from foldwise.llm.texts import Texts, binary_array, lookup_indices, run_starts
from foldwise.runtime import get_target_parallelism

SLAB_BYTES = 4 * 2**20
MIN_TASK_BYTES = 2**20
MAX_TASK_BYTES = 128 * 2**20
_ROW_BYTES = 64
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class Slab:
    """A batch of whole documents, sorted so that row order is deterministic across reads."""

    number: int
    rows: pa.Table
    texts: Texts

    @classmethod
    def of(cls, key: tuple[pa.Scalar, ...], rows: pa.Table) -> "Slab":
        sorted_rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        return cls(key[0].as_py(), sorted_rows, Texts.of(sorted_rows["text"]))

    def result(self, **added: pa.Array | np.ndarray) -> pa.Table:
        """Return one row per document, with the passthrough columns followed by the `added` columns."""
        passthrough = self.rows.drop_columns(["slab", "id", "text"])
        return pa.table(
            dict(zip(passthrough.column_names, passthrough.columns)) | added
        )


@dataclass(frozen=True)
class Slabs:
    """Rows hash-partitioned by `id` and `text`, so that duplicates and sources are spread across all slabs."""

    rows: DataFrame
    n_bytes: int
    n_tasks: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Slabs":
        row_size = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
        n_bytes = rows.agg(F.sum(row_size)).first()[0] or 0
        # Message count grows as slabs x buckets, so use no more partitions than needed to keep tasks busy.
        parallelism = min(
            get_target_parallelism(rows.sparkSession), n_bytes // MIN_TASK_BYTES + 1
        )
        n_tasks = max(parallelism, ceil(n_bytes / MAX_TASK_BYTES))
        n_slabs = max(2 * n_tasks, ceil(n_bytes / SLAB_BYTES))
        use_small_batches(rows.sparkSession)
        with_slab_id = rows.withColumn(
            "slab", pmod(xxhash64("id", "text"), lit(n_slabs)).cast("int")
        )
        return cls(with_slab_id.repartition(n_tasks, "slab"), n_bytes, n_tasks)

    @property
    def n_buckets(self) -> int:
        """The number of buckets, chosen so that each handles at most two slabs' worth of text."""
        return max(self.n_tasks, ceil(self.n_bytes / SLAB_BYTES / 2))

    def map(
        self, function: Callable[[Slab], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply `function` to each slab."""
        return self.rows.groupBy("slab").applyInArrow(
            lambda key, rows: function(Slab.of(key, rows)), schema
        )

    def map_with(
        self,
        messages: DataFrame,
        function: Callable[[Slab, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each slab with the `messages` whose `address` is its slab number, and apply `function`."""
        grouped_messages = messages.repartition(self.n_tasks, "address").groupBy(
            "address"
        )
        cogrouped = (
            self.rows.toDF(*self.rows.columns).groupBy("slab").cogroup(grouped_messages)
        )
        return cogrouped.applyInArrow(
            lambda key, rows, inbox: function(Slab.of(key, rows), inbox), schema
        )

    def in_buckets(
        self,
        messages: DataFrame,
        function: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group `messages` by `address` and apply `function` to each bucket id and its messages."""
        grouped_messages = messages.repartition(self.n_tasks, "address").groupBy(
            "address"
        )
        return grouped_messages.applyInArrow(
            lambda key, inbox: function(key[0].as_py(), inbox), schema
        )


class MessageCodec:
    """Serializes numeric records into one row per sender and address, with each field stored as raw bytes."""

    def __init__(self, **fields: type):
        self.fields = fields
        self.schema = ", ".join(
            ["address int", "sender int", *(f"`{name}` binary" for name in fields)]
        )

    def pack(
        self, sender: int, addresses: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        """Pack records into one message per address, preserving their order within each message."""
        order = np.argsort(addresses, kind="stable")
        addresses = addresses[order].astype(np.int32)
        starts = run_starts(addresses)
        offsets = np.append(starts, len(order))
        packed = {
            name: binary_array(offsets, values[name][order].astype(dtype))
            for name, dtype in self.fields.items()
        }
        return pa.table(
            {
                "address": addresses[starts],
                "sender": np.full(len(starts), sender, np.int32),
                **packed,
            }
        )

    def field(self, messages: pa.Table, name: str) -> np.ndarray:
        """Decode one field of all records into a flat array."""
        return Texts.of(messages[name]).data.view(self.fields[name])

    def sizes(self, messages: pa.Table) -> np.ndarray:
        """Return the number of records in each message."""
        name, dtype = next(iter(self.fields.items()))
        return np.diff(Texts.of(messages[name]).offsets) // np.dtype(dtype).itemsize

    def senders(self, messages: pa.Table) -> np.ndarray:
        """Return the sender of each record."""
        return np.repeat(messages["sender"].to_numpy(), self.sizes(messages))


def to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Convert hashes to keys with the bucket id in the high 32 bits and the truncated hash in the low 32 bits.

    Only the low bits are shuffled. The bucket count scales with the corpus, so the collision rate stays bounded.
    """
    return (hashes >> _HALF_BITS) * np.uint64(
        n_buckets
    ) >> _HALF_BITS << _HALF_BITS | hashes.astype(np.uint32)


def get_bucket_ids(keys: np.ndarray) -> np.ndarray:
    """Extract the bucket id from each bucketed key."""
    return keys >> _HALF_BITS


@dataclass(frozen=True)
class HashCounts:
    """Approximate corpus-wide hash frequencies. Never undercounts, but rare collisions can overcount."""

    n_buckets: int
    parcels = MessageCodec(key=np.uint32, count=np.uint32)

    def take(self, slabs: Slabs, hash_fn: Callable[[Slab], np.ndarray]) -> DataFrame:
        """Count hashes across all slabs and send each slab the totals for its hashes that occur more than once."""
        partial_counts = slabs.map(
            lambda slab: self._count_locally(slab.number, hash_fn(slab)),
            self.parcels.schema,
        )
        return slabs.in_buckets(partial_counts, self._add_up, self.parcels.schema)

    def counts(self, hashes: np.ndarray, inbox: pa.Table) -> np.ndarray:
        """Look up the counts for a slab's hashes in the messages it received, defaulting to 1."""
        repeated_keys = self.parcels.senders(inbox).astype(
            np.uint64
        ) << _HALF_BITS | self.parcels.field(inbox, "key")
        counts = np.append(self.parcels.field(inbox, "count"), np.uint32(1))
        return counts[
            lookup_indices(to_bucketed_keys(hashes, self.n_buckets), repeated_keys)
        ]

    def _count_locally(self, slab: int, hashes: np.ndarray) -> pa.Table:
        keys, counts = np.unique(
            to_bucketed_keys(hashes, self.n_buckets), return_counts=True
        )
        return self.parcels.pack(slab, get_bucket_ids(keys), key=keys, count=counts)

    def _add_up(self, bucket: int, inbox: pa.Table) -> pa.Table:
        keys = self.parcels.field(inbox, "key")
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, self.parcels.field(inbox, "count")).clip(
            max=2**32 - 1
        )[codes]
        is_repeated = totals > 1
        senders = self.parcels.senders(inbox)[is_repeated]
        return self.parcels.pack(
            bucket, senders, key=keys[is_repeated], count=totals[is_repeated]
        )
