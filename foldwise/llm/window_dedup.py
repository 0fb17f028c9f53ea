"""Remove passages that already appear in an earlier document, using word windows that double in length per level.

A window can only be a duplicate if both its halves are. The first level therefore counts all windows of one short
length, and each later level checks only the windows of twice the length whose halves were both duplicates. The
search ends at the target length, or earlier if no candidates remain.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from foldwise.functions.columns import column
from foldwise.llm.frames import Carried
from foldwise.llm.slabs import (
    MessageCodec,
    Slab,
    Slabs,
    get_bucket_ids,
    to_bucketed_keys,
)
from foldwise.llm.texts import (
    Words,
    combine_hashes,
    sizes_to_offsets,
    lookup_indices,
    window_hashes,
)

# 32-bit keys are enough before the last level, where a hash collision only keeps an extra candidate.
_SEEN_ELSEWHERE_CODEC = MessageCodec(key=np.uint32)
_SEEN_EARLIER_CODEC = MessageCodec(key=np.uint64, first_id=np.int64)
_RESPONSE_CODEC = MessageCodec(bits=np.uint8)
_MAX_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected in the input
    text, not in the text left after removal. `first_length` is the maximum window length at the first level; it
    affects cost but never the result. Windows are compared by hash, with a false match probability of about 1e-13
    per window.

    Each row is returned with its deduplicated text, its other columns unchanged, and `n_words` (before removal),
    `n_removed` and `removed_spans` (byte ranges of the input text). These overwrite columns of the same names.
    Null and empty texts are preserved and have zero words. Long texts are never truncated. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. A null id is treated as the largest id.
    Empty input returns an empty result.
    """
    inputs = {
        "id": column(id_column).cast("bigint"),
        "text": column(text_column).cast("string"),
    }
    carried = Carried.of(
        docs, [text_column, "n_words", "n_removed", "removed_spans"], **inputs
    )
    slabs = Slabs.of(carried.frame)
    search = _MultilevelSearch(doubling_lengths(window, first_length), slabs.n_buckets)

    responses = None
    for length in search.lengths:
        codec, lookup = (
            (_SEEN_EARLIER_CODEC, _lookup_seen_earlier)
            if length == window
            else (_SEEN_ELSEWHERE_CODEC, _lookup_seen_elsewhere)
        )
        build_requests = partial(search.ask, length)
        requests = (
            slabs.map(build_requests, codec.schema)
            if responses is None
            else slabs.map_with(responses, build_requests, codec.schema)
        )
        level_responses = slabs.in_buckets(
            requests, lookup, _RESPONSE_CODEC.schema
        ).withColumn("length", lit(length))
        # A dedicated shuffle lets all later levels reuse these responses without recomputing them.
        level_responses = level_responses.repartition(
            slabs.n_tasks, "address", "length"
        )
        responses = (
            level_responses
            if responses is None
            else responses.unionByName(level_responses)
        )
    return carried.restore(
        slabs.map_with(responses, search.cut, carried.schema(_RESULT_SCHEMA)),
        text=text_column,
    )


def doubling_lengths(window: int, first_length: int) -> list[int]:
    """Return the window length of each level. The two halves of an odd-length window overlap by one word."""
    if window < 2 or first_length < 1:
        raise ValueError("A window needs two words, and the first level one.")
    lengths = [(window + 1) // 2, window]
    while lengths[0] > first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


@dataclass(frozen=True)
class _Windows:
    """Candidate windows of one length: start word indices, hashes, and routing hashes for bucket assignment."""

    starts: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray

    def doubled(
        self, is_duplicate: np.ndarray, shift: int, rows: np.ndarray
    ) -> "_Windows":
        """Return the longer windows whose halves, `shift` words apart, and all windows in between are duplicates."""
        starts = self.starts[is_duplicate]
        hashes = self.hashes[is_duplicate]
        left_starts = starts[:-shift]
        right_starts = starts[shift:]
        contiguous = np.flatnonzero(
            (right_starts - left_starts == shift)
            & (rows[left_starts] == rows[right_starts])
        )
        left = hashes[contiguous]
        right = hashes[contiguous + shift]
        return _Windows(
            starts[contiguous],
            combine_hashes(left, right),
            combine_hashes(right, ~left),
        )


@dataclass(frozen=True)
class _MultilevelSearch:
    """The per-slab steps of the search. Stateless: earlier levels are replayed from their responses."""

    lengths: list[int]
    n_buckets: int

    def ask(self, length: int, slab: Slab, inbox: pa.Table | None = None) -> pa.Table:
        """Build lookup requests for the slab's distinct candidates of this length, routed to their buckets."""
        words = slab.texts.words()
        windows = self._candidates(words, inbox, length)
        if length < self.lengths[-1]:
            bucketed_keys, _ = np.unique(
                to_bucketed_keys(windows.hashes, self.n_buckets), return_counts=True
            )
            return _SEEN_ELSEWHERE_CODEC.pack(
                slab.number, get_bucket_ids(bucketed_keys), key=bucketed_keys
            )
        ids = _get_doc_ids(slab)[words.rows[windows.starts]]
        buckets, keys, codes = self._distinct(windows)
        return _SEEN_EARLIER_CODEC.pack(
            slab.number, buckets, key=keys, first_id=_min_id_per_code(codes, ids)
        )

    def cut(self, slab: Slab, inbox: pa.Table) -> pa.Table:
        """Remove from the slab's documents all windows found in an earlier document, in this slab or another."""
        words = slab.texts.words()
        window = self.lengths[-1]
        windows = self._candidates(words, inbox, window)
        rows = words.rows
        ids = _get_doc_ids(slab)[rows[windows.starts]]
        buckets, _, codes = self._distinct(windows)
        duplicate_starts = windows.starts[
            _decode_responses(inbox, window, buckets)[codes]
            | (_min_id_per_code(codes, ids)[codes] < ids)
        ]

        # Remove each word together with its trailing whitespace.
        word_ends = np.minimum(
            np.append(words.starts[1:], len(slab.texts.data))[: len(rows)],
            slab.texts.offsets[rows + 1],
        )
        deduplicated, spans = slab.texts.without(
            words.starts[duplicate_starts], word_ends[duplicate_starts + window - 1]
        )
        removed_counts = np.diff(duplicate_starts, prepend=-window).clip(max=window)
        return slab.result(
            text=pc.if_else(
                slab.rows["text"].is_valid(), deduplicated.view(pa.string()), None
            ),
            n_words=words.counts,
            n_removed=np.bincount(
                rows[duplicate_starts], removed_counts, len(slab.texts)
            ).astype(np.int64),
            removed_spans=spans,
        )

    def _candidates(
        self, words: Words, inbox: pa.Table | None, length: int
    ) -> _Windows:
        starts = words.window_starts(self.lengths[0])
        hashes = window_hashes(words.hashes(), self.lengths[0])[starts]
        windows = _Windows(starts, hashes, hashes)
        for current_length, next_length in zip(self.lengths, self.lengths[1:]):
            if current_length == length or not len(windows.starts):
                break
            bucketed_keys = to_bucketed_keys(windows.hashes, self.n_buckets)
            distinct_keys, counts = np.unique(bucketed_keys, return_counts=True)
            duplicate_keys = distinct_keys[
                (counts > 1)
                | _decode_responses(
                    inbox, current_length, get_bucket_ids(distinct_keys)
                )
            ]
            windows = windows.doubled(
                lookup_indices(bucketed_keys, duplicate_keys) >= 0,
                next_length - current_length,
                words.rows,
            )
        return windows

    def _distinct(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket ids and hashes of the distinct windows, and each window's index into them."""
        keys, first_indices, codes = np.unique(
            windows.hashes, return_index=True, return_inverse=True
        )
        return (
            get_bucket_ids(
                to_bucketed_keys(windows.routes[first_indices], self.n_buckets)
            ),
            keys,
            codes,
        )


def _get_doc_ids(slab: Slab) -> np.ndarray:
    return slab.rows["id"].fill_null(_MAX_ID).to_numpy()


def _min_id_per_code(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(codes.max(initial=-1) + 1, _MAX_ID)
    np.minimum.at(min_ids, codes, ids)
    return min_ids


def _lookup_seen_elsewhere(bucket: int, inbox: pa.Table) -> pa.Table:
    keys = _SEEN_ELSEWHERE_CODEC.field(inbox, "key")
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return _encode_responses(
        bucket,
        inbox,
        _SEEN_ELSEWHERE_CODEC.sizes(inbox),
        lookup_indices(keys, distinct_keys[counts > 1]) >= 0,
    )


def _lookup_seen_earlier(bucket: int, inbox: pa.Table) -> pa.Table:
    codes = (
        pa.array(_SEEN_EARLIER_CODEC.field(inbox, "key"))
        .dictionary_encode()
        .indices.to_numpy()
    )
    ids = _SEEN_EARLIER_CODEC.field(inbox, "first_id")
    return _encode_responses(
        bucket,
        inbox,
        _SEEN_EARLIER_CODEC.sizes(inbox),
        _min_id_per_code(codes, ids)[codes] < ids,
    )


def _bit_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each response's bit position in byte-aligned messages, and each message's size in bytes."""
    n_bytes = (sizes + 7) // 8
    padding = 8 * sizes_to_offsets(n_bytes)[:-1] - sizes_to_offsets(sizes)[:-1]
    return np.arange(sizes.sum()) + np.repeat(padding, sizes), n_bytes


def _encode_responses(
    bucket: int, inbox: pa.Table, sizes: np.ndarray, responses: np.ndarray
) -> pa.Table:
    """Pack the responses as one bit per request, preserving each sender's request order."""
    positions, n_bytes = _bit_positions(sizes)
    bits = np.zeros(8 * n_bytes.sum(), bool)
    bits[positions] = responses
    return _RESPONSE_CODEC.pack(
        bucket, np.repeat(inbox["sender"].to_numpy(), n_bytes), bits=np.packbits(bits)
    )


def _decode_responses(inbox: pa.Table, length: int, buckets: np.ndarray) -> np.ndarray:
    """Unpack the responses to the requests sent to `buckets` for one window length."""
    messages = inbox.filter(pc.equal(inbox["length"], length)).sort_by("sender")
    positions, _ = _bit_positions(np.unique(buckets, return_counts=True)[1])
    responses = np.empty(len(buckets), bool)
    responses[np.argsort(buckets, kind="stable")] = np.unpackbits(
        _RESPONSE_CODEC.field(messages, "bits")
    )[positions]
    return responses
