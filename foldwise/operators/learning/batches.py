"""Expose examples as Arrow record batches for Python-side passes over the data."""

import threading
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from foldwise.operators.learning.examples import split_by_task
from foldwise.runtime import materialize

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Batches:
    """Arrow batches of a DataFrame with a `task` column.

    Converting wide rows to Arrow costs more than most passes, so the batches can be cached with `store`.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._stored: DataFrame | None = None
        self._lock = threading.Lock()

    def store(self) -> None:
        """Serialize and materialize the batches once for reuse in later passes."""
        with self._lock:
            if self._stored is None:
                self._stored = materialize(
                    self._rows.mapInArrow(
                        _serialize_batches, "task string, batch binary"
                    )
                )

    def map(
        self,
        function: BatchFunction,
        schema: str,
        tasks: Collection[str] | None,
        row_filter: Column,
    ) -> DataFrame:
        """Apply `function` to each partition of the given `tasks`, or of all tasks if None.

        `row_filter` is not applied to cached batches, so `function` may also receive rows that do not match it.
        """
        task_filter = lit(True) if tasks is None else col("task").isin(list(tasks))
        if self._stored is None:
            return self._rows.filter(task_filter & row_filter).mapInArrow(
                function, schema
            )
        return self._stored.filter(task_filter).mapInArrow(
            partial(_apply_to_serialized_batches, function), schema
        )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for task, batch in split_by_task(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"task": [str(task)], "batch": [sink.getvalue().to_pybytes()]}
        )


def _apply_to_serialized_batches(
    function: BatchFunction, stored: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for batch in stored
        for payload in batch["batch"]
    )
    return function(stream.read_next_batch() for stream in streams)
