import random

import pytest
from pyspark.sql.functions import lit

from foldwise.llm import jaccard_join
from foldwise.llm.components import component_roots
from foldwise.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from foldwise.runtime import create_small_df
from tests.llm.corpus import (
    documents,
    jaccard_components,
    generate_text,
    generate_corpus_with_duplicates,
)


def classes(spark, rows, **options):
    clustered = cluster_near_duplicates(documents(spark, rows), **options).collect()
    assert len(clustered) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in clustered}


def test_clusters_match_brute_force(spark):
    boundary_rows = [
        (900, "a b c d e f g"),
        (901, "A B C D E F G h"),
        (902, "a b c d e f g x y"),
    ]
    rows = generate_corpus_with_duplicates(5) + boundary_rows
    actual = classes(spark, rows)
    assert actual == jaccard_components(rows)
    assert [actual[doc_id] for doc_id, _ in boundary_rows] == [
        (3, 900),
        (4, 900),
        (5, 902),
    ]


def test_salted_posting_lists_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_POSTINGS_TOGETHER", 8)
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(3, 9))))
        for doc_id in range(300)
    ]
    expected = jaccard_components(rows, percent=70, n_words=1)
    assert 30 < len({component for _, component in expected.values()}) < 270
    assert classes(spark, rows, threshold=0.7, n_words=1) == expected


def test_group_members_match_even_if_neither_matches_first_member(spark):
    texts = []
    for group in "klmnopqr":
        rare_prefix, outlier, similar_suffixes = (
            f"{group}1 {group}2 {group}3",
            "a b c d e",
            ["v w x y z", "v w x y a"],
        )
        texts += [f"{rare_prefix} {suffix}" for suffix in (outlier, *similar_suffixes)]
    rows = list(enumerate(texts))
    assert classes(spark, rows, n_words=1) == {
        key: (8, key - (key % 3 == 2)) for key, _ in rows
    }


def test_pairs_include_all_similar_distinct_sets_and_each_duplicate_once(spark):
    rows = [
        (1, "a b c d"),
        (2, "D C B A"),
        (3, "a b c d e"),
        (4, "a b c"),
        (5, "b c d e"),
        (6, "a b c d"),
        (7, None),
    ]
    pairs = find_similar_pairs(documents(spark, rows), n_words=1).collect()
    assert sorted(map(tuple, pairs)) == [
        (1, 2, 1.0),
        (1, 3, 0.8),
        (1, 4, 0.75),
        (1, 6, 1.0),
        (3, 5, 0.8),
    ]


def test_keeps_one_row_per_cluster_with_duplicates_null_ids_and_column_collisions(
    spark,
):
    rng = random.Random(1)
    first = generate_text(rng, 80)
    second = generate_text(rng, 80)
    rows = [
        (7, first),
        (7, first),
        (9, first + " more"),
        (None, first),
        (None, second),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows).withColumns(
        {"label": lit("mine"), "size": lit(None).cast("int")}
    )
    deduplicated_df = drop_near_duplicates(docs).orderBy("doc_id")
    assert [tuple(row) for row in deduplicated_df.collect()] == [
        (None, second, "mine", None),
        (3, None, "mine", None),
        (4, "", "mine", None),
        (7, first, "mine", None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert classes(spark, []) == {}
    with pytest.raises(ValueError):
        classes(spark, [], threshold=0)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 200),
    ]
    roots = dict(
        component_roots(
            create_small_df(spark, edges, "left bigint, right bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 150], 100
    )
