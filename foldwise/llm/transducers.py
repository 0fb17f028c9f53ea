"""Finite-state transducers for byte-level BPE: an encoder (bytes to tokens) and a decoder (tokens to text).

A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund, Martens and van der
Merwe, "Constructing a BPE tokenization DFA", 2024). A nondeterministic transducer can therefore encode by
hypothesizing token boundaries and validating adjacent pairs. Here it is determinized by tracking all hypotheses
at once, and states are built lazily as the input reaches them.
"""

import marshal
from collections.abc import Iterable, Mapping, Sequence
from math import inf

import numpy as np
import pyarrow as pa

MAX_MOVES = 600_000
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

Tokens = tuple[int, ...]
Hypothesis = tuple[Tokens, bytes]

_END, _N_SYMBOLS = 256, 257
_INITIAL_HYPOTHESES: list[Hypothesis] = [((), b"")]
# UTF-8 lead bytes whose next byte has a narrower range than 0x80 to 0xBF (Unicode Standard, table 3-7).
_SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}


def recover_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of lower-ranked tokens it is merged from."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_rank, i = min(
                (ranks.get(parts[i] + parts[i + 1], inf), i)
                for i in range(len(parts) - 1)
            )
            if pair_rank > rank:
                raise ValueError(
                    f"No merges of lower rank lead to the token {token!r}."
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class EncodingTransducer:
    """Single-pass BPE encoder that emits a token as soon as all active hypotheses start with it.

    A hypothesis is a sequence of complete tokens plus a prefix of the next token. A state is the set of active
    hypotheses, the last of which has only complete tokens. Hypotheses can diverge only as far back as a merge chain
    reaches, so the lookahead, and hence the number of states, is bounded by the vocabulary rather than the input.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Mapping[int, tuple[int, int]]
    ):
        self._ranks = ranks
        self._parts = merges
        self._merged = {parts: rank for rank, parts in merges.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._moves: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    @property
    def n_states(self) -> int:
        """The number of states currently cached."""
        return len(self._states)

    def encode(self, pieces: Iterable[bytes]) -> list[int]:
        """Encode each piece from the initial state and return the concatenated token ids."""
        tokens, get_transition = [], self._moves.get
        for piece in pieces:
            state = 0
            for symbol in (*piece, _END):
                state, emitted = get_transition(state + symbol) or self._build_move(
                    state, symbol
                )
                tokens += emitted
        return tokens

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._moves.clear()
        self._number_of(_INITIAL_HYPOTHESES)

    def _number_of(self, hypotheses: list[Hypothesis]) -> int:
        """Get or assign a state id. Ids are multiples of the alphabet size, so `state + symbol` is a transition key."""
        # Serialized states use a fifth of the memory; marshal version 2 encodes equal values identically.
        serialized = marshal.dumps(hypotheses, 2)
        if serialized not in self._numbers:
            self._numbers[serialized] = len(self._states) * _N_SYMBOLS
            self._states.append(serialized)
        return self._numbers[serialized]

    def _build_move(self, state: int, symbol: int) -> tuple[int, Tokens]:
        hypotheses = marshal.loads(self._states[state // _N_SYMBOLS])
        if len(self._moves) >= MAX_MOVES:
            self._forget()
            state = self._number_of(hypotheses)
        target, emitted = (
            (_INITIAL_HYPOTHESES, hypotheses[-1][0])
            if symbol == _END
            else self._advance(hypotheses, bytes([symbol]))
        )
        transition = self._moves[state + symbol] = (self._number_of(target), emitted)
        return transition

    def _advance(
        self, hypotheses: list[Hypothesis], byte: bytes
    ) -> tuple[list[Hypothesis], Tokens]:
        """Consume one byte and return the remaining hypotheses and the common token prefix to emit."""
        active, completed = [], ()
        for tokens, prefix in hypotheses:
            prefix += byte
            if prefix in self._unfinished:
                active.append((tokens, prefix))
            token = None if completed else self._ranks.get(prefix)
            if token is not None and (
                not tokens or self._may_follow(tokens[-1], token)
            ):
                completed = (*tokens, token)
        n_common = len(completed)
        for tokens, _ in active:
            while tokens[:n_common] != completed[:n_common]:
                n_common -= 1
        return [
            (tokens[n_common:], prefix)
            for tokens, prefix in [*active, (completed, b"")]
        ], completed[:n_common]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes their merges in reverse order. At each step, the two parts adjacent to the boundary must not form a
        pair that ranks before the merge that consumed one of them. On a tie, the leftmost pair merges first.
        """
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            left_merge_rank = left if left in self._parts else -1
            right_merge_rank = right if right in self._parts else -1
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._parts[left][1]
            elif right_merge_rank >= 0:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class StreamingDecoder:
    """Incrementally decodes tokens into text, buffering the bytes of an incomplete UTF-8 character.

    The buffer is its only state. Malformed bytes and unknown ids are replaced with U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, b"\xff")
                for rank in range(max(tokens_by_rank) + 2)
            ],
            pa.large_binary(),
        )
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next token ids and return the characters they complete."""
        tokens = self._tokens.take(
            np.minimum(np.asarray(ids, np.int64).view(np.uint64), len(self._tokens) - 1)
        )
        data = bytes(tokens.buffers()[2] or b"")[: tokens.total_values_length]
        # The decoder resets at every non-continuation byte, so only the tail needs byte-by-byte decoding.
        tail_start = next(
            (i for i in range(len(data) - 1, -1, -1) if not 0x80 <= data[i] <= 0xBF),
            None,
        )
        text = ""
        if tail_start is not None:
            text, self._held, data = (
                (self._held + data[:tail_start]).decode(errors="replace"),
                b"",
                data[tail_start:],
            )
        for byte in data:
            characters, self._held = _decode_utf8_byte(self._held, byte)
            text += characters
        return text

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for a new stream."""
        pending, self._held = self._held, b""
        return REPLACEMENT_CHAR if pending else ""


def _decode_utf8_byte(pending: bytes, byte: int) -> tuple[str, bytes]:
    """Consume one UTF-8 byte and return the decoded characters and the bytes still pending."""
    if not pending:
        return (
            (chr(byte), b"")
            if byte < 0x80
            else (
                ("", bytes([byte])) if 0xC2 <= byte <= 0xF4 else (REPLACEMENT_CHAR, b"")
            )
        )
    low, high = _SECOND_BYTE_RANGES.get(pending[-1], (0x80, 0xBF))
    if not low <= byte <= high:
        characters, pending = _decode_utf8_byte(b"", byte)
        return REPLACEMENT_CHAR + characters, pending
    pending += bytes([byte])
    return (
        (pending.decode(), b"")
        if len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0)
        else ("", pending)
    )
