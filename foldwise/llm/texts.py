"""Texts stored in a contiguous byte buffer for vectorized splitting, hashing and span removal."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values + _GOLDEN
    for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding value into a new, order-sensitive hash."""
    return mix64(hashes * _GOLDEN + values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` and return the raw bytes of each segment as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about `n_bytes` each, to bound memory usage."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*run_starts(starts // n_bytes), len(texts)]
    return (texts[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column."""
        array = values.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        return np.ndarray(len(self.data) + 8, "<u8", padded, strides=(1,))

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def without(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Remove byte ranges, which may overlap but must not cross text boundaries.

        Returns the remaining bytes of each text and its merged removed spans, with `start` and `end` relative to it.
        """
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        rows = self.rows_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(rows, np.arange(len(self) + 1))
        remaining = binary_array(
            self.offsets - sizes_to_offsets(ends - starts)[span_offsets],
            self.data[keep_mask],
        )
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], ends - self.offsets[rows]], ["start", "end"]
        )
        return remaining, list_array(span_offsets, spans)


@dataclass(frozen=True)
class Words:
    """The byte ranges of all words. The words of text `i` have indices `offsets[i]` to `offsets[i + 1] - 1`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of `length` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + length
            <= np.repeat(self.offsets[1:], self.counts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        octets = self.texts.octets()
        lengths = self.ends - self.starts
        head = octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = octets[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        hashes = combine_hashes(mix64(head) + lengths.astype(np.uint64), tail)
        long_indices = np.flatnonzero(lengths > 16)
        data = memoryview(self.texts.data)
        ranges = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in ranges),
            np.uint64,
        )
        return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes by recursively combining the hashes of its two halves."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    shift = length // 2
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:])
