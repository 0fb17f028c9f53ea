"""Find maximal repeats in one bucket of an enhanced suffix array using longest common prefix (LCP) intervals.

The scan follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Suffix(NamedTuple):
    """The bytes starting at a position, the preceding bytes in reverse order, and a caller-assigned id."""

    after: bytes
    before: bytes
    number: int


class Repeat(NamedTuple):
    """A group of suffixes that share exactly `n_before` bytes to the left and `n_after` bytes to the right."""

    n_before: int
    n_after: int
    suffixes: list[Suffix]


def common_prefix(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield `(depth, start, stop)` for each maximal range `sorted_strings[start:stop]` whose longest common
    prefix is `depth` bytes. Child intervals are yielded before their parents."""
    lcp_array = [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1]
    stack = [(-1, 0)]
    for stop, depth in enumerate(lcp_array, start=1):
        start = stop - 1
        while stack[-1][0] > depth:
            interval_depth, start = stack.pop()
            yield interval_depth, start, stop
        if stack[-1][0] < depth:
            stack.append((depth, start))


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[Repeat]:
    """Yield each maximal repeat of at least `min_length` bytes spanning the suffix positions, with all its
    occurrences. A repeat is maximal if extending it in either direction would lose an occurrence.
    """
    suffix_array = sorted(suffixes)
    for n_after, start, stop in lcp_intervals(
        [suffix.after for suffix in suffix_array]
    ):
        for n_before, group in _left_diverse_groups(
            suffix_array[start:stop], min_length - n_after
        ):
            # Groups with a longer common prefix were already reported by a child interval.
            if common_prefix(min(group).after, max(group).after) == n_after:
                yield Repeat(n_before, n_after, group)


def _left_diverse_groups(
    interval: list[Suffix], min_before: int
) -> Iterator[tuple[int, list[Suffix]]]:
    """Yield the groups in an interval whose left contexts match for at least `min_before` bytes before diverging."""
    left_sorted = sorted(interval, key=lambda suffix: suffix.before)
    for n_before, start, stop in lcp_intervals(
        [suffix.before for suffix in left_sorted]
    ):
        if n_before >= min_before:
            yield n_before, left_sorted[start:stop]
