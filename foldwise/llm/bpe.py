"""Byte-level BPE encoding and decoding of DataFrame columns, using a token rank file."""

import base64
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from foldwise.functions.columns import column
from foldwise.llm.frames import apply_arrow_udf, cache_per_worker, text_of
from foldwise.llm.texts import Texts, iter_chunks, list_array
from foldwise.llm.transducers import (
    EncodingTransducer,
    StreamingDecoder,
    recover_merges,
)
from foldwise.llm.word_cache import WordCache

# Pre-tokenization regex: contractions, letters, digits, symbols and whitespace. Merges apply only within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class BytePairCodec:
    """BPE tokenizer defined by a vocabulary and its merges. Encoding and decoding require no shuffle.

    Rows are processed independently, regardless of IDs or duplicates, and empty input produces empty output.
    The output column overwrites any existing column with the same name; all other columns pass through.
    """

    ranks: dict[bytes, int]
    merges: dict[int, tuple[int, int]]

    @classmethod
    def of_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return cls(ranks, recover_merges(ranks))

    def encode(
        self, docs: DataFrame, text_column: str = "text", ids_column: str = "ids"
    ) -> DataFrame:
        """Add a token ID column, without truncation or special tokens. Null and empty texts yield an empty array."""
        get_encoder = cache_per_worker(
            (self.ranks, self.merges), lambda tables: build_word_encoder(*tables)
        )

        def encode_batch(texts: pa.Array) -> pa.Array:
            encoded = (
                get_encoder().encode(Texts.of(chunk)) for chunk in iter_chunks(texts)
            )
            return pa.concat_arrays(
                [list_array(offsets, ids) for ids, offsets in encoded]
            )

        return docs.withColumn(
            ids_column,
            apply_arrow_udf(encode_batch, "array<int>", text_of(text_column)),
        )

    def decode(
        self, df: DataFrame, ids_column: str = "ids", text_column: str = "text"
    ) -> DataFrame:
        """Decode token IDs into a text column.

        A null array decodes to an empty string. Invalid bytes and null or unknown IDs become U+FFFD.
        """
        get_decoder = cache_per_worker(self.ranks, StreamingDecoder)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            decoder = get_decoder()
            ids = id_lists.values.fill_null(-1).to_numpy()
            spans = zip(
                id_lists.offsets.to_pylist(),
                id_lists.value_lengths().fill_null(0).to_pylist(),
            )
            texts = [
                decoder.feed(ids[start : start + length]) + decoder.finish()
                for start, length in spans
            ]
            return pa.array(texts, pa.string())

        return df.withColumn(
            text_column, apply_arrow_udf(decode_batch, "string", column(ids_column))
        )


def build_word_encoder(
    ranks: dict[bytes, int], merges: dict[int, tuple[int, int]]
) -> WordCache:
    """Build a caching encoder that pre-tokenizes uncached words and encodes them with the transducer."""
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    transducer = EncodingTransducer(ranks, merges)

    def encode(strings: list[str]) -> list[int]:
        return transducer.encode(
            map(str.encode, chain.from_iterable(map(pretokenize, strings)))
        )

    return WordCache(encode, {rank: len(token) for token, rank in ranks.items()})
