import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from foldwise.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    binomial_cdf,
    measure_quality,
)
from foldwise.runtime import create_small_df
from tests.llm.corpus import (
    documents,
    generate_text,
    generate_corpus_with_duplicates,
    split_words,
)

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rows = [
        *generate_corpus_with_duplicates(3),
        (900, "a # b\n \n \na # b\na # b\r\n<c>"),
        (901, "x x x x"),
        (902, "x x x"),
    ]
    metrics = {
        row.doc_id: row for row in measure_quality(documents(spark, rows)).collect()
    }
    for doc_id, text in rows:
        counts = compute_expected_counts(text)
        assert tuple(metrics[doc_id][name] for name in COUNT_COLUMNS) == counts
        assert metrics[doc_id].base_failed == (
            counts[0] < 50 or 2 * counts[4] > counts[0]
        )


def test_binomial_cdf_matches_exact_values(spark):
    cases = create_small_df(
        spark, [(0, 59), (3, 200), (40, 1000), (4_800, 100_000)], "k bigint, n bigint"
    )
    *small, large = cases.select(
        "k", "n", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect()
    for k, n, tail in small:
        assert tail == pytest.approx(
            sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        )
    assert large[2] == pytest.approx(0.0018, abs=2e-4)


def test_cutoffs_bound_false_rejections_per_stratum_even_at_higher_total_error(spark):
    def make_stratum(name, good, bad):
        return [(name, severity, 1) for severity in good] + [
            (name, severity, 0) for severity in bad
        ]

    rows = [
        *make_stratum("apart", [0.6] * 300, [5.0] * 50),
        *make_stratum("mixed", [0.6] * 285 + [3.0] * 15, [2.5] * 200),
        *make_stratum("borderline", [0.6] * 192 + [3.0] * 4, [2.5] * 200),
        *make_stratum("few", [0.6] * 20, [5.0] * 20),
    ]
    schema = "doc_id int, lang string, severity double, quality int"
    labels_df = create_small_df(
        spark, [(key, *row) for key, row in enumerate(rows)], schema
    )
    metrics_df = labels_df.withColumn("base_failed", lit(False))
    cutoffs = {
        row.stratum.strip('["]'): row.cutoff
        for row in QualityRules().calibrate(metrics_df, labels_df).collect()
    }
    assert (
        1 < cutoffs["apart"] < 3 <= min(cutoffs["mixed"], cutoffs["borderline"])
        and "few" not in cutoffs
    )
    # A single stratum needs no multiple-testing correction, so four errors in 196 are acceptable.
    assert (
        QualityRules()
        .calibrate(metrics_df.where("lang = 'borderline'"), labels_df)
        .first()
        .cutoff
        < 2.5
    )


def test_filter_drops_corrupted_rows_and_keeps_clean_edge_cases(spark):
    rng = random.Random(0)
    clean = [
        (key, generate_text(rng, 80), "en" if key % 2 else None) for key in range(200)
    ]
    # Synthetic text, deliberately corrupted with symbols.
    corrupted = [
        (key, generate_text(rng, 80).replace(" ", "### "), "en")
        for key in range(200, 230)
    ]
    clean_edge_cases = [clean[0], (None, generate_text(rng, 80), "fr")]
    docs = create_small_df(
        spark,
        [*clean, *corrupted, *clean_edge_cases, (300, None, "en"), (301, "", None)],
        DOCS,
    )
    docs = docs.withColumns({"kept": lit("mine"), "words": lit("mine")})
    labels = [
        *((key, int(key < 200)) for key in range(220)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    filtered_df = QualityRules().filter(docs, create_small_df(spark, labels, LABELS))
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, "mine", "mine") for row in clean + clean_edge_cases
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )

    unlabelled = (
        QualityRules().judge(docs, create_small_df(spark, [], LABELS)).collect()
    )
    assert all(row.cutoff is None and row.kept != row.base_failed for row in unlabelled)


def test_handles_empty_input(spark):
    assert (
        QualityRules()
        .judge(create_small_df(spark, [], DOCS), create_small_df(spark, [], LABELS))
        .collect()
        == []
    )
