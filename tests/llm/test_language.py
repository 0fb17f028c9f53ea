import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from foldwise.llm.language import LanguageLearner, fit_temperature, count_ngrams
from foldwise.runtime import create_small_df
from tests.llm.corpus import SYLLABLES, documents, generate_text

SCHEMA = "text string, lang string"


def labelled(spark, seed, n_rows):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=n_rows)
    return create_small_df(
        spark,
        [(generate_text(rng, rng.randint(4, 60), lang), lang) for lang in languages],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_small_df(
        spark, [(None, "xx"), ("123", "yy"), ("unlabelled", None)], SCHEMA
    )
    return LanguageLearner(max_training_rows=150).fit(
        labelled(spark, 0, 600).union(invalid_df)
    )


def test_ngrams_ignore_case_and_neighbouring_texts():
    first, _, second, third = count_ngrams(pa.array(["Abab", "zzz", "abAB", "1 ́!"]))
    assert np.array_equal(first, second) and sorted(first[1]) == [1] * 8 + [2] * 3
    assert len(third[0]) == 0


def test_predicts_language_of_held_out_rows(spark, model):
    predicted = model.predict(labelled(spark, 1, 300)).collect()
    assert model.languages == ["de", "en", "fr"]
    assert np.mean([row.lang_pred == row.lang for row in predicted]) >= 0.99
    assert all(1 / 3 <= row.score <= 1 for row in predicted)


def test_l1_penalty_makes_model_sparse(spark):
    dense, sparse = (
        LanguageLearner(l1=l1).fit(labelled(spark, 0, 100)) for l1 in (0, 0.3)
    )
    assert 0 < len(sparse.features) < len(dense.features) / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(2)
    mostly_german = f"{generate_text(rng, 1000)} {generate_text(rng, 60_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (None, mostly_german),
        (None, mostly_german),
    ]
    docs = documents(spark, rows).withColumns(
        {"score": lit("mine"), "found": lit("mine")}
    )
    predicted = model.predict(docs).collect()
    assert [row.lang_pred for row in predicted] == [
        "und",
        "und",
        "und",
        "de",
        "de",
    ] and predicted[0].score == 0
    assert [tuple(row) for row in model.filter(docs).collect()] == [
        (None, mostly_german, "mine", "mine")
    ] * 2
    assert model.filter(docs, wanted=["en"]).collect() == []


@pytest.mark.parametrize("learned", [["en"], ["de", "en"]])
def test_rejects_unseen_languages_when_trained_on_few_languages(spark, learned):
    model = LanguageLearner().fit(
        labelled(spark, 0, 200).filter(col("lang").isin(learned))
    )
    unseen_lang_texts = [
        "Река поднималась три дня подряд.",
        "河水连续上涨了三天。",
        "Tämä kylä muutti markkinat mäkiin.",
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    *unseen_lang_texts,
                    f"{generate_text(random.Random(3), 60)} {unseen_lang_texts[0]}",
                ]
            )
        ),
    )
    assert all(row.score >= 0.5 for row in model.predict(docs).collect())
    assert [row.doc_id for row in model.filter(docs).collect()] == [3]
    known_lang_df = labelled(spark, 1, 200).filter(col("lang").isin(learned))
    assert model.filter(known_lang_df).count() == known_lang_df.count()


def test_handles_empty_training_set(spark):
    model = LanguageLearner().fit(create_small_df(spark, [], SCHEMA))
    docs = documents(spark, [(1, "some text")])
    assert (
        model.predict(docs).first().lang_pred == "und"
        and model.filter(docs).count() == 1
    )
    assert model.predict(documents(spark, [])).collect() == []
