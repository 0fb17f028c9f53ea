"""The two-pass AUC, computed from blocks of scores, matches the exact AUC."""

import pytest

from foldwise.operators.evaluation import ranking
from tests.support.frames import rows


@pytest.mark.parametrize("by", [["name"], []])
def test_two_pass_auc_matches_exact_auc(spark, monkeypatch, by):
    monkeypatch.setattr(ranking, "SCORES_PER_BLOCK", 20)
    predictions_df = spark.range(0, 3_000, 1, 3).selectExpr(
        "nullif(string(id % 4), '0') AS name",
        "CASE WHEN id % 4 = 3 THEN 1 WHEN id % 97 > 0 THEN pmod(hash(id), 2) END AS label",
        "CASE id % 31 WHEN 0 THEN double('nan') WHEN 1 THEN NULL WHEN 2 THEN -0D WHEN 3 THEN 0D"
        " ELSE pmod(hash(id, 1), 300) / 300 END AS score",
    )
    assert rows(ranking.two_pass_auc(predictions_df, by)) == rows(
        ranking.roc_auc(predictions_df, by).select(*by, "auc")
    )


def test_two_pass_auc_returns_no_rows_for_empty_input(spark):
    empty_df = spark.range(0).selectExpr("id AS name", "1 AS label", "0.5D AS score")
    assert rows(ranking.two_pass_auc(empty_df, ["name"])) == []
