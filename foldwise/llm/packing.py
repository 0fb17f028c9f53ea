"""Pack documents into fixed-capacity training sequences using bounded-space online best-fit bin packing.

Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001), show that best fit
keeps its worst-case ratio with a fixed number of open bins, provided that the fullest bin is closed first.
"""

from collections.abc import Iterable
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from foldwise.functions.columns import column
from foldwise.llm.frames import (
    Carried,
    apply_arrow_udf,
    cache_per_worker,
    store,
    text_of,
)
from foldwise.llm.texts import (
    Texts,
    binary_array,
    iter_chunks,
    list_array,
    sizes_to_offsets,
)
from foldwise.llm.word_cache import WordCache
from foldwise.operators.relational.joins import join_lookup

PIECES_PER_LANE = 8192
MAX_DUPLICATES_PER_SALT = 256


class OpenBins:
    """Tracks up to `max_open` partially filled bins. Bit `n` of a bitmask is set if a bin has exactly `n` free."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.n_bins = self.n_open = 0
        self._rooms = 0
        self._bins_by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting open bin, or a new bin if none fits. Return the bin id and offset."""
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.max_open:
                self._take(_lowest_bit(self._rooms))
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if remaining := free_space - length:
            self._bins_by_room.setdefault(remaining, []).append(bin_id)
            self._rooms |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split the result into pieces if it exceeds `capacity`.

    Every piece after the first has exactly `capacity` tokens. Output columns are the id, `piece` (zero-based),
    `start`, `length`, and `ids` as little-endian 32-bit integers. Special token strings are encoded as plain text.
    A null or empty text produces one piece containing only `eos_token_id`. Every row is tokenized, including
    duplicates and rows with a null id. Other columns are dropped, and empty input gives empty output.
    """
    get_encoder = cache_per_worker(
        Path(tokenizer_path).read_text(encoding="utf-8"), _build_word_encoder
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _split_into_pieces(
                    *get_encoder().encode(Texts.of(chunk)), capacity, eos_token_id
                )
                for chunk in iter_chunks(texts)
            ]
        )

    pieces = apply_arrow_udf(
        tokenize_batch,
        "array<struct<start: bigint, length: bigint, ids: binary>>",
        text_of(text_column),
    )
    tokenized_df = docs.select(column(id_column), pieces).toDF("id", "pieces")
    exploded_df = tokenized_df.select(
        "id", posexplode_outer("pieces").alias("piece", "part")
    ).select("id", "piece", "part.*")
    return exploded_df.toDF(id_column, *exploded_df.columns[1:])


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, max_open_bins: int = 4096
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, so that the pieces of a sequence are contiguous.

    Rows are hash-partitioned into groups of a few thousand, and each group is packed independently, longest piece
    first. This avoids skew from any one source or set of duplicates, and makes task retries deterministic. Ties
    are broken by hash, and each duplicate row is packed. Existing `sequence_id` and `offset` columns are
    overwritten, and other columns pass through. A `length` that is null, negative or above `capacity` raises an
    error. Empty input gives empty output.
    """
    length = column("length").cast("bigint")
    validated_length = when(length.between(0, capacity), length).otherwise(
        raise_error("A piece does not fit a sequence.")
    )
    carried = Carried.of(pieces, ["sequence_id", "offset"], length=validated_length)
    partitioned_df, n_partitions = _assign_partitions(store(carried.frame))
    passthrough_columns = list(carried.names)

    def pack_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, bins = table.sort_by(
            [("length", "descending"), ("draw", "ascending")]
        ), OpenBins(capacity, max_open_bins)
        bin_ids, offsets = np.array(
            [bins.place(length) for length in table["length"].to_pylist()], np.int64
        ).T
        packed = table.select(passthrough_columns).append_column(
            "sequence_id", [bin_ids * n_partitions + key[0].as_py()]
        )
        return packed.append_column("offset", [offsets])

    schema = carried.schema("sequence_id bigint, offset bigint")
    return carried.restore(
        partitioned_df.groupBy("lane").applyInArrow(pack_partition, schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `ids` of its pieces and their start `offsets`."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences_df = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _assign_partitions(stored_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a content hash (`draw`) and a partition id (`lane`). Return the DataFrame and the partition count.

    Duplicate rows share a hash, so heavily duplicated rows are salted by position in the stored table to avoid skew.
    """
    hashed_df = stored_df.withColumn(
        "draw",
        xxhash64(*(name for name, dtype in stored_df.dtypes if "map<" not in dtype)),
    )
    hash_counts_df = hashed_df.groupBy("draw").count()
    partition_key = col("draw")
    n_rows, max_duplicates = (
        hash_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_duplicates > MAX_DUPLICATES_PER_SALT:
        hot_keys_df = hash_counts_df.filter(col("count") > MAX_DUPLICATES_PER_SALT)
        hashed_df = join_lookup(
            hashed_df.withColumn("place", monotonically_increasing_id()),
            hot_keys_df,
            ["draw"],
        )
        partition_key = when(col("count").isNull(), partition_key).otherwise(
            xxhash64("place")
        )
    n_partitions = max(1, ceil(n_rows / PIECES_PER_LANE))
    return (
        hashed_df.select(
            *stored_df.columns,
            "draw",
            pmod(partition_key, lit(n_partitions)).alias("lane"),
        ),
        n_partitions,
    )


def _build_word_encoder(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or type(pre_tokenizer).__name__ != "ByteLevel"
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "Packing needs a byte-level tokenizer that neither normalizes nor prefixes its input."
        )
    tokenizer.encode_special_tokens = True

    def encode(strings: list[str]) -> Iterable[int]:
        return chain.from_iterable(
            tokenizer.encode(string, add_special_tokens=False).ids for string in strings
        )

    # A byte-level vocabulary uses one character per byte, so a token's length is its size in bytes.
    return WordCache(
        encode,
        {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()},
    )


def _split_into_pieces(
    token_ids: np.ndarray, offsets: np.ndarray, capacity: int, eos_token_id: int
) -> pa.Array:
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    piece_offsets = sizes_to_offsets(n_pieces)
    lengths = np.full(piece_offsets[-1], capacity)
    lengths[piece_offsets[:-1]] = doc_lengths - capacity * (n_pieces - 1)
    token_offsets = sizes_to_offsets(lengths)
    starts = token_offsets[:-1] - np.repeat(
        sizes_to_offsets(doc_lengths)[:-1], n_pieces
    )
    token_bytes = binary_array(
        token_offsets, np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
    )
    return list_array(
        piece_offsets,
        pa.StructArray.from_arrays(
            [starts, lengths, token_bytes], ["start", "length", "ids"]
        ),
    )
