import random

import pytest
from pyspark.sql.functions import asc_nulls_last, desc, lit

from foldwise.llm.window_dedup import doubling_lengths, remove_repeated_windows
from tests.llm.corpus import (
    documents,
    deduplicate_word_spans,
    generate_text,
    generate_corpus_with_duplicates,
    split_words,
)


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(50, 13) == [13, 25, 50]
    assert doubling_lengths(16, 1) == [1, 2, 4, 8, 16]
    with pytest.raises(ValueError):
        doubling_lengths(1, 1)


@pytest.mark.parametrize(("window", "first_length"), [(50, 13), (7, 1)])
def test_matches_brute_force(spark, window, first_length):
    rows = generate_corpus_with_duplicates(window)
    deduplicated_df = remove_repeated_windows(
        documents(spark, rows), window, first_length
    )
    result = {row.doc_id: row for row in deduplicated_df.collect()}
    assert {
        doc_id: split_words(row.text) for doc_id, row in result.items()
    } == deduplicate_word_spans(rows, window)
    for doc_id, text in rows:
        row, data = result[doc_id], bytearray((text or "").encode())
        for span in reversed(row.removed_spans):
            del data[span.start : span.end]
        assert row.text == (None if text is None else data.decode())
        assert (row.n_words, row.n_removed) == (
            len(split_words(text)),
            len(split_words(text)) - len(split_words(row.text)),
        )


def test_keeps_repeat_one_word_shorter_than_window(spark):
    words = [f"w{i}" for i in range(50)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[1:] + ["other"])),
        (3, "before\n" + "\t".join(words) + " after"),
    ]
    result = remove_repeated_windows(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [rows[0][1], rows[1][1], "before\nafter"]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_text(random.Random(1), 60)
    docs = documents(spark, [(1, text), (1, text), (None, text), (None, None)])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("slab", "id", "N_WORDS", "a.b")}
    )
    result = remove_repeated_windows(docs).orderBy(
        asc_nulls_last("doc_id"), desc("n_words")
    )
    assert result.columns == [
        "doc_id",
        "slab",
        "id",
        "a.b",
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert [(row.doc_id, row.text, row.slab) for row in result.collect()] == [
        (1, text, "mine"),
        (1, text, "mine"),
        (None, "", "mine"),
        (None, None, "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_windows(
        documents(spark, generate_corpus_with_duplicates(0)[:40])
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("- Exchange hashpartitioning(slab") == 1
