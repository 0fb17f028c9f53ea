import random

from pyspark.sql.functions import lit

import corpus_pipeline
from foldwise.runtime import materialize, create_small_df
from tests.llm.corpus import generate_text, split_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_labels(spark, data_dir, rows):
    create_small_df(spark, rows, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (key, generate_text(rng, 90, lang), lang)
        for key, lang in enumerate(["en", "de"] * 60)
    ]
    passage = clean[1][1]
    long_text = generate_text(rng, 5000)
    # Synthetic edge cases: corrupted text, digits only, duplicates and a passage copied from another document.
    edge_cases = [
        (200, generate_text(rng, 90).replace(" ", " $$$ "), "en"),
        (201, None, None),
        (202, " ".join(str(number) for number in range(10_000, 10_090)), "en"),
        (203, clean[0][1] + " postscript", "en"),
        clean[2],
        (204, f"{long_text}\n{passage}", None),
        (None, generate_text(rng, 90), "en"),
    ]
    write_labels(spark, tmp_path, [(key, 1) for key, *_ in clean] + [(200, 0)])
    docs = create_small_df(
        spark, [(*row, None, len(row[1] or "")) for row in clean + edge_cases], SCHEMA
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "score", "label", "n_words", "length")}
    )
    columns, row_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        row_counts.append(docs.count())
        assert docs.columns == columns
    assert row_counts == [125, 124, 122, 122]

    remaining = {row.doc_id: row for row in docs.collect()}
    assert all(
        (remaining[key].text, remaining[key].n_words) == (text, "mine")
        for key, text, _ in clean
    )
    assert split_words(remaining[204].text) == split_words(long_text) and remaining[
        204
    ].n_chars == len(remaining[204].text)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(remaining) and all(
        len(row.ids) == 4 * row.length for row in pieces
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    create_small_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
