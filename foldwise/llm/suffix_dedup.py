"""Find and remove long repeated byte strings with a sparse, distributed suffix array.

Every window of the minimum length has an anchor (a minimizer): the position in its first half where the next
few bytes have the smallest hash. Equal windows have the same anchor offset, so indexing only the suffixes at
anchors, about 1% of the total, finds every repeat. Suffixes that share a fixed-length prefix are shuffled to
that prefix's bucket, together with the bytes of the windows they anchor. Each bucket sorts its suffixes and
scans them for maximal repeats using exact byte comparison.

A hot prefix, one with too many suffixes for a single task, is salted across several buckets. The windows
anchored by those suffixes are then also matched across buckets by hash, so that no repeat is missed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, struct, xxhash64

from foldwise.functions.columns import column
from foldwise.llm.frames import Carried, store
from foldwise.llm.slabs import HashCounts, MessageCodec, Slab, Slabs
from foldwise.llm.suffix_intervals import Repeat, Suffix, find_maximal_repeats
from foldwise.llm.texts import Texts, combine_hashes, run_starts, mix64

MAX_SUFFIXES_TOGETHER = 1024
_BLOCK_BYTES = 2**15
_LOW_32_MASK = np.uint64(2**32 - 1)

_SUFFIXES_SCHEMA = "address int, lead int, context binary, crowded boolean, slab int, starts array<bigint>"
_STRING_CODEC = MessageCodec(
    key=np.uint64, slab=np.int32, start=np.int64, settled=np.bool_
)
_OCCURRENCE_CODEC = MessageCodec(start=np.int64, length=np.int32, piece=np.int64)
_RESULT_SCHEMA = "kept binary, n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>"

Location = tuple[int, int]
Occurrence = tuple[int, int, int, int]


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All
    occurrences are removed, and duplicates are detected on the original input only.

    Each output row drops the text column and adds `kept` (binary, since a removal may split a character),
    `n_bytes` (the original size) and `removed_spans` (the maximal removed byte ranges), replacing any columns of
    the same names. Null text is treated as empty, and texts are never truncated. Ids do not affect matching, so
    they may be null or non-unique; duplicate rows count as repeats of each other. Empty input gives empty output.
    """
    passthrough = Carried.of(
        docs,
        [text_column, "kept", "n_bytes", "removed_spans"],
        **_input_columns(id_column, text_column)
    )
    slabs = Slabs.of(passthrough.frame)
    occurrences = _SuffixArray(min_length, HashCounts(slabs.n_buckets)).occurrences(
        slabs, _merge_nested_repeats
    )
    return passthrough.restore(
        slabs.map_with(occurrences, _remove_spans, passthrough.schema(_RESULT_SCHEMA))
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find maximal repeats of at least `min_length` bytes and return one row per occurrence.

    The columns are `repeat_id`, `length`, `n_occurrences`, the id column and `start` (a byte offset). If a repeat
    contains a long segment that also occurs elsewhere, the segment gets its own group and the repeat is reported
    on either side of it. Rare variants at the boundary of a passage with over a thousand occurrences may be
    reported in fragments. Together the occurrences cover exactly the bytes that `remove_repeated_bytes` removes,
    and edge cases are handled the same way.
    """
    slabs = Slabs.of(
        Carried.of(docs, docs.columns, **_input_columns(id_column, text_column)).frame
    )
    occurrences = _SuffixArray(min_length, HashCounts(slabs.n_buckets)).occurrences(
        slabs, _all_occurrences
    )
    pieces = store(
        slabs.map_with(
            occurrences,
            _locate_occurrences,
            "piece bigint, length bigint, row bigint, id bigint, start bigint",
        )
    )
    repeats = pieces.drop("length").join(
        store(_merge_overlapping_pieces(pieces)), "piece"
    )
    columns = [
        col("piece").alias("repeat_id"),
        "length",
        "n_occurrences",
        col("id").alias(id_column),
        "start",
    ]
    return repeats.select(*columns)


def _input_columns(id_column: str, text_column: str) -> dict:
    return {
        "id": column(id_column).cast("bigint"),
        "text": column(text_column).cast("string").cast("binary"),
    }


def _merge_overlapping_pieces(pieces: DataFrame) -> DataFrame:
    """Merge overlapping per-anchor pieces that have the same occurrence layout, keeping the first piece's id."""
    origins = store(
        pieces.groupBy("piece").agg(F.min(struct("row", "start")).start.alias("origin"))
    )
    layouts = (
        pieces.join(origins, "piece")
        .groupBy("piece", "length", "origin")
        .agg(
            bit_xor(xxhash64("row", col("start") - col("origin"))).alias("layout"),
            count("*").alias("n_occurrences"),
        )
    )
    window_spec = Window.partitionBy("layout", "n_occurrences").orderBy(
        "origin", "piece"
    )
    end = col("origin") + col("length")
    has_gap = col("origin") > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        layouts.withColumn("apart", has_gap)
        .withColumn("run", count_if("apart").over(window_spec))
        .groupBy("layout", "n_occurrences", "run")
        .agg(
            F.min(struct("origin", "piece")).piece.alias("piece"),
            (F.max(end) - F.min("origin")).alias("length"),
        )
    )


def find_anchors(texts: Texts, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield `(anchor, start, stop)` tuples where all windows of `length` bytes in `start:stop` share the anchor."""
    n_candidates = length - _anchor_prefix_length(length) + 1
    octets = texts.octets()
    byte_mask = np.uint64(2 ** (8 * min(8, _anchor_prefix_length(length))) - 1)
    for text_start, text_end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
        for block_start in range(text_start, text_end - length + 1, _BLOCK_BYTES):
            n_windows = min(_BLOCK_BYTES, text_end - length + 1 - block_start)
            hashes = mix64(
                octets[block_start : block_start + n_windows + n_candidates - 1]
                & byte_mask
            )
            minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
            width = 1
            while width < n_candidates:
                step = min(width, n_candidates - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            run_offsets = run_starts(minima)
            starts = (block_start + run_offsets).tolist()
            stops = (
                start + length - 1 for start in [*starts[1:], block_start + n_windows]
            )
            yield from zip(
                (block_start + (minima[run_offsets] & _LOW_32_MASK)).tolist(),
                starts,
                stops,
            )


def _anchor_prefix_length(length: int) -> int:
    """Return the minimum number of bytes from the anchor to the end of a window of `length` bytes."""
    return (length + 1) // 2


@dataclass(frozen=True)
class _SuffixArray:
    """Builds and scans the suffix array. A suffix is shuffled as its context: the span of all windows it anchors."""

    min_length: int
    census: HashCounts

    def occurrences(
        self, slabs: Slabs, emit_fn: Callable[..., Iterator[Occurrence]]
    ) -> DataFrame:
        """Return the repeat occurrences produced by `emit_fn`, as messages to the slabs that contain them."""
        prefix_counts = self.census.take(
            slabs, lambda slab: self._opening_hashes(self._contexts(slab))
        )
        suffixes = slabs.map_with(
            prefix_counts, self._shared_suffixes, _SUFFIXES_SCHEMA
        )

        def scan_bucket(bucket: int, inbox: pa.Table) -> pa.Table:
            occurrences = (
                occurrence
                for scan_result in self._scan(inbox)
                for occurrence in emit_fn(*scan_result)
            )
            slab, start, length, piece_id = np.fromiter(
                occurrences, np.dtype((np.int64, 4))
            ).T
            return _OCCURRENCE_CODEC.pack(
                bucket, slab, start=start, length=length, piece=piece_id
            )

        salted_windows = slabs.in_buckets(
            suffixes, self._crowded_strings, _STRING_CODEC.schema
        )
        cross_bucket_matches = slabs.in_buckets(
            salted_windows, self._match_across_buckets, _OCCURRENCE_CODEC.schema
        )
        return slabs.in_buckets(
            suffixes, scan_bucket, _OCCURRENCE_CODEC.schema
        ).unionByName(cross_bucket_matches)

    def _contexts(self, slab: Slab) -> dict[tuple[int, bytes], list[int]]:
        """Map each distinct `(anchor_offset, context)` pair in the slab to its start positions."""
        data = slab.texts.data.tobytes()
        contexts = defaultdict(list)
        for anchor, start, stop in find_anchors(slab.texts, self.min_length):
            contexts[anchor - start, data[start:stop]].append(start)
        return contexts

    def _opening_hashes(
        self, contexts: dict[tuple[int, bytes], list[int]]
    ) -> np.ndarray:
        prefix_length = _anchor_prefix_length(self.min_length)
        return np.fromiter(
            (
                xxhash.xxh3_64_intdigest(
                    context[anchor_offset : anchor_offset + prefix_length]
                )
                for anchor_offset, context in contexts
            ),
            np.uint64,
        )

    def _shared_suffixes(self, slab: Slab, inbox: pa.Table) -> pa.Table:
        contexts = self._contexts(slab)
        hashes = self._opening_hashes(contexts)
        entries = list(contexts.items())
        counts = self.census.counts(hashes, inbox).astype(np.uint64)
        shared_indices = np.flatnonzero(
            (counts > 1) | np.fromiter((len(starts) > 1 for _, starts in entries), bool)
        )
        n_salts = (counts[shared_indices] - 1) // MAX_SUFFIXES_TOGETHER + 1
        salts = (
            mix64((shared_indices + (slab.number << 32)).astype(np.uint64)) % n_salts
        )
        shared_entries = [entries[index] for index in shared_indices.tolist()]
        columns = {
            "address": (
                combine_hashes(hashes[shared_indices], salts) % self.census.n_buckets
            ).astype(np.int32),
            "lead": pa.array(
                [anchor_offset for (anchor_offset, _), _ in shared_entries], pa.int32()
            ),
            "context": pa.array(
                [context for (_, context), _ in shared_entries], pa.binary()
            ),
            "crowded": n_salts > 1,
            "slab": np.full(len(shared_indices), slab.number, np.int32),
            "starts": pa.array(
                [starts for _, starts in shared_entries], pa.list_(pa.int64())
            ),
        }
        return pa.table(columns)

    def _scan(
        self, inbox: pa.Table
    ) -> Iterator[tuple[Iterator[Repeat], list[list[Location]]]]:
        """For each prefix, yield its maximal repeats and the `(slab, anchor)` locations of each of its suffixes."""
        prefix_length = _anchor_prefix_length(self.min_length)
        entries_by_prefix = defaultdict(list)
        for (anchor_offset, context), locations in _group_locations_by_context(
            inbox
        ).items():
            entries_by_prefix[
                context[anchor_offset : anchor_offset + prefix_length]
            ].append(
                (context[anchor_offset:], context[:anchor_offset][::-1], locations)
            )
        for entries in entries_by_prefix.values():
            # Add a suffix twice if it has multiple locations, so that it forms its own LCP interval.
            suffixes = [
                Suffix(*sides, suffix_id)
                for suffix_id, (*sides, locations) in enumerate(entries)
                for _ in locations[:2]
            ]
            yield find_maximal_repeats(suffixes, self.min_length), [
                locations for _, _, locations in entries
            ]

    def _crowded_strings(self, bucket: int, inbox: pa.Table) -> pa.Table:
        """Emit one location per distinct window of the salted suffixes, flagging those matched within this bucket."""
        digests = bytearray()
        sources = []
        length = self.min_length
        for (anchor_offset, context), locations in _group_locations_by_context(
            inbox.filter(inbox["crowded"])
        ).items():
            n_windows = len(context) - length + 1
            digests += b"".join(
                [
                    xxhash.xxh3_128_digest(context[i : i + length])
                    for i in range(n_windows)
                ]
            )
            sources.append(
                (
                    locations[0][0],
                    locations[0][1] - anchor_offset,
                    len(locations),
                    n_windows,
                )
            )
        slab, start, n_locations, n_windows = (
            np.array(sources, np.int64).reshape(-1, 4).T
        )
        partition_hashes, keys = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        source_indices = np.repeat(np.arange(len(sources)), n_windows)
        keys, first_indices, codes = np.unique(
            keys, return_index=True, return_inverse=True
        )
        matched_locally = np.bincount(codes, n_locations[source_indices]) > 1
        starts = (start - np.cumsum(n_windows) + n_windows)[
            source_indices[first_indices]
        ] + first_indices
        addresses = partition_hashes[first_indices] % self.census.n_buckets
        return _STRING_CODEC.pack(
            bucket,
            addresses,
            key=keys,
            slab=slab[source_indices[first_indices]],
            start=starts,
            settled=matched_locally,
        )

    def _match_across_buckets(self, bucket: int, inbox: pa.Table) -> pa.Table:
        keys, slabs, starts, matched_locally = (
            _STRING_CODEC.field(inbox, name) for name in _STRING_CODEC.fields
        )
        _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
        missed = ((counts > 1) & (np.bincount(codes, matched_locally) < counts))[codes]
        lengths = np.full(missed.sum(), self.min_length)
        return _OCCURRENCE_CODEC.pack(
            bucket,
            slabs[missed],
            start=starts[missed],
            length=lengths,
            piece=keys[missed],
        )


def _group_locations_by_context(
    suffixes: pa.Table,
) -> dict[tuple[int, bytes], list[Location]]:
    locations = defaultdict(list)
    columns = (
        suffixes[name].to_pylist() for name in ("lead", "context", "slab", "starts")
    )
    for anchor_offset, context, slab, starts in zip(*columns):
        locations[anchor_offset, context] += [
            (slab, start + anchor_offset) for start in starts
        ]
    return locations


def _all_occurrences(
    repeats: Iterator[Repeat], places: list[list[Location]]
) -> Iterator[Occurrence]:
    for n_before, n_after, suffixes in repeats:
        content = suffixes[0].before[:n_before][::-1] + suffixes[0].after[:n_after]
        piece_id = int.from_bytes(xxhash.xxh3_64_digest(content), signed=True)
        for suffix_id in {suffix.number for suffix in suffixes}:
            yield from (
                (slab, anchor - n_before, n_before + n_after, piece_id)
                for slab, anchor in places[suffix_id]
            )


def _merge_nested_repeats(
    repeats: Iterator[Repeat], places: list[list[Location]]
) -> Iterator[Occurrence]:
    """Merge the nested repeats around each anchor into one span, since removal only needs their union."""
    max_before = [0] * len(places)
    max_after = [0] * len(places)
    for n_before, n_after, suffixes in repeats:
        for _, _, suffix_id in suffixes:
            max_before[suffix_id], max_after[suffix_id] = max(
                max_before[suffix_id], n_before
            ), max(max_after[suffix_id], n_after)
    for n_before, n_after, locations in zip(max_before, max_after, places):
        if n_after:
            yield from (
                (slab, anchor - n_before, n_before + n_after, 0)
                for slab, anchor in locations
            )


def _remove_spans(slab: Slab, inbox: pa.Table) -> pa.Table:
    starts = _OCCURRENCE_CODEC.field(inbox, "start")
    remaining, spans = slab.texts.without(
        starts, starts + _OCCURRENCE_CODEC.field(inbox, "length")
    )
    return slab.result(
        kept=remaining, n_bytes=np.diff(slab.texts.offsets), removed_spans=spans
    )


def _locate_occurrences(slab: Slab, inbox: pa.Table) -> pa.Table:
    starts = _OCCURRENCE_CODEC.field(inbox, "start")
    row_indices = slab.texts.rows_at(starts)
    columns = {
        "piece": _OCCURRENCE_CODEC.field(inbox, "piece"),
        "length": _OCCURRENCE_CODEC.field(inbox, "length").astype(np.int64),
        "row": (slab.number << 32) + row_indices,
        "id": slab.rows["id"].take(row_indices),
        "start": starts - slab.texts.offsets[row_indices],
    }
    return pa.table(columns)
