import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc, lit

from foldwise.llm import suffix_dedup
from foldwise.llm.suffix_dedup import remove_repeated_bytes, find_repeat_groups
from foldwise.llm.suffix_intervals import Suffix, find_maximal_repeats, lcp_intervals
from tests.llm.corpus import (
    documents,
    generate_text,
    find_repeated_byte_ranges,
    generate_corpus_with_duplicates,
)


def test_lcp_intervals_of_small_suffix_array():
    suffixes = sorted(b"banana"[start:] for start in range(6))
    assert list(lcp_intervals(suffixes)) == [(3, 1, 3), (1, 0, 3), (2, 4, 6), (0, 0, 6)]


def test_maximal_repeats_extend_left_until_mismatch():
    contexts = [(b"xab", b"cd1"), (b"yab", b"cd2"), (b"zzb", b"cd3"), (b"qqq", b"cd4")]
    suffixes = [
        Suffix(after, before[::-1], index)
        for index, (before, after) in enumerate(contexts)
    ]
    repeats = [
        (left, right, {s.number for s in members})
        for left, right, members in find_maximal_repeats(suffixes, 3)
    ]
    assert repeats == [(2, 2, {0, 1}), (1, 2, {0, 1, 2})]


@pytest.mark.parametrize(
    ("length", "together"), [(400, 1024), (400, 2), (31, 3), (9, 1024)]
)
def test_matches_brute_force_regardless_of_prefix_bucket_size(
    spark, monkeypatch, length, together
):
    monkeypatch.setattr(suffix_dedup, "MAX_SUFFIXES_TOGETHER", together)
    rows = generate_corpus_with_duplicates(length)
    result = {
        row.doc_id: row
        for row in remove_repeated_bytes(documents(spark, rows), length).collect()
    }
    expected = find_repeated_byte_ranges(rows, length)
    assert {
        doc_id: [tuple(span) for span in row.removed_spans]
        for doc_id, row in result.items()
    } == expected
    for doc_id, text in rows:
        data = bytearray((text or "").encode())
        assert result[doc_id].n_bytes == len(data)
        for start, end in reversed(expected[doc_id]):
            del data[start:end]
        assert result[doc_id].kept == data


def test_repeat_group_lists_all_occurrences_at_full_length(spark):
    rng = random.Random(3)
    common = generate_text(rng, 400)
    rare = generate_text(rng, 120)
    rows = [
        (1, f"A{common}B{rare}C"),
        (2, f"DD{common}E"),
        (3, f"{common}F{common}"),
        (4, f"G{rare}"),
        (5, rare[:399]),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, rows)).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].add(
            (row.doc_id, row.start)
        )
    assert {key[1:]: occurrences for key, occurrences in groups.items()} == {
        (len(common), 4): {(1, 1), (2, 2), (3, 0), (3, len(common) + 1)},
        (len(rare), 2): {(1, len(common) + 2), (4, 1)},
    }


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_text(random.Random(1), 100)
    docs = documents(spark, [(1, text), (1, text), (None, text[:300]), (None, None)])
    result = remove_repeated_bytes(
        docs.withColumns({"slab": lit("mine"), "kept": lit(0)})
    )
    assert [
        (row.doc_id, row.kept, row.slab)
        for row in result.orderBy(desc("n_bytes")).collect()
    ] == [
        (1, b"", "mine"),
        (1, b"", "mine"),
        (None, text[:300].encode(), "mine"),
        (None, b"", "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []
