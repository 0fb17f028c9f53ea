import random

import pytest
from pyspark.sql.functions import lit

from foldwise.llm.fingerprints import (
    SIGNATURE_SIZE,
    estimate_jaccard,
    lz78_phrases,
    signature,
    with_fingerprints,
)
from foldwise.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_lz78_phrases_match_known_example():
    assert lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}


def test_estimated_jaccard_is_close_to_exact_phrase_similarity(spark):
    rng = random.Random(0)
    text = generate_text(rng, 900)
    long_text = generate_text(rng, 40_000)
    candidates = [
        text,
        text[:4000] + generate_text(rng, 300, "de"),
        generate_text(rng, 900),
        generate_text(rng, 900, "fr"),
        "",
    ]
    pairs = [
        *((text, candidate) for candidate in candidates),
        (long_text, long_text + generate_text(rng, 40_000, "de")),
        ("abab", "abb"),
    ]
    fingerprints_df = with_fingerprints(
        create_small_df(spark, pairs, "a string, b string"), first="a", second="b"
    )
    estimates = [
        row[0]
        for row in fingerprints_df.select(estimate_jaccard("first", "second")).collect()
    ]
    exact = [
        len(lz78_phrases(a) & lz78_phrases(b)) / len(lz78_phrases(a) | lz78_phrases(b))
        for a, b in pairs
    ]
    assert estimates == pytest.approx(exact, abs=0.09) and estimates[-1] == exact[-1]
    assert (
        estimates[0]
        == 1
        > estimates[1]
        > estimates[2]
        > estimates[3]
        > estimates[4]
        == 0
    )


def test_fingerprints_handle_edge_cases_and_duplicate_rows(spark):
    docs_df = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).withColumn("fingerprint", lit("replaced"))
    fingerprints_df = with_fingerprints(docs_df, fingerprint="text").withColumn(
        "same", estimate_jaccard("fingerprint", "fingerprint")
    )
    expected = [
        (None, text, signature(text or "").tolist(), 1.0)
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert [tuple(row) for row in fingerprints_df.collect()] == expected
    assert len(signature(generate_text(random.Random(0), 5000))) == SIGNATURE_SIZE
    assert with_fingerprints(documents(spark, []), fingerprint="text").collect() == []
