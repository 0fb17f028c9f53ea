"""Word-level tokenization with a cache, so that frequent words are encoded only once."""

import os
from collections.abc import Callable, Iterable, Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.texts import Texts, binary_array, sizes_to_offsets

MAX_CACHED_WORDS = 600_000
_WORDS_PER_STRING = 64

# True for bytes that cannot start a Unicode whitespace character.
_IS_NON_WHITESPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches token ids per word, splitting texts before the last whitespace character preceding each word.

    Byte-level BPE already splits its input at these boundaries, so token ids are unaffected both by splitting there
    and by concatenating uncached words to avoid one tokenizer call per word. `encode` converts the concatenated
    strings to a flat sequence of token ids, and `token_bytes` maps each token id to its length in bytes.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[int]],
        token_bytes: Mapping[int, int],
    ):
        self._encode = encode
        self._token_bytes = np.array(
            [token_bytes.get(token, 0) for token in range(max(token_bytes) + 1)]
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the start offset of each text's ids."""
        is_boundary = _word_boundaries(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(boundaries, texts.data).dictionary_encode()
        ids = Texts.of(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.data.view(np.int32),
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since words seen early tend to be the frequent ones.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS // 2))
        keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_miss = cached_ids.is_null()
        new_ids = self._work_out(Texts.of(words.filter(is_miss)))
        self._known.update(
            zip(
                keys[is_miss.to_numpy(zero_copy_only=False)],
                new_ids.to_numpy(zero_copy_only=False),
            )
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _work_out(self, words: Texts) -> pa.Array:
        is_string_start = ~_word_boundaries(words)[words.offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        strings = (
            binary_array(words.offsets[is_string_start], words.data)
            .view(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(self._encode(strings), np.int32)
        return binary_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), words.offsets),
            ids,
        )


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Flag spaces and newlines followed by a word in the same text. The mask has an extra entry for the end."""
    current_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[: len(current_bytes)] = (
        (current_bytes == 0x20) | (current_bytes == 0x0A)
    ) & _IS_NON_WHITESPACE_BYTE[next_bytes]
    is_boundary[texts.offsets - 1] = False
    return is_boundary
