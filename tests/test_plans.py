"""Tests for the physical plans of selected jobs and the CLI that runs them."""

import re

import pandas as pd
import pytest

from foldwise.__main__ import main
from foldwise.plans.catalog import discover_all_jobs


@pytest.fixture
def plan_of(spark, test_data, capsys):
    def explain_job(job_name: str) -> str:
        discover_all_jobs()[job_name](spark, str(test_data / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "name", ["date_features", "interaction_features", "parse_text_fields"]
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|InArrow", plan_of(name))


@pytest.mark.parametrize(
    "name", ["wilcoxon_methods", "friedman_methods", "target_association"]
)
def test_p_values_are_computed_in_the_jvm(plan_of, name):
    assert not re.search("Python|InArrow", plan_of(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("fold_sensitivity")
    assert "EqualTo(state,COMPLETE)" in plan and not re.search(
        "params|error_text", plan
    )


def test_rank_trials_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("rank_trials"))


def test_approximate_profile_uses_one_scan_and_one_shuffle(plan_of):
    plan = plan_of("profile_columns_approx")
    assert (
        len(re.findall(r"\) Scan parquet", plan))
        == len(re.findall(r"\) Exchange", plan))
        == 1
    )


def test_cli_writes_job_output(spark, test_data, tmp_path):
    main(["class_balance", str(test_data / "sf0.001"), "--output-dir", str(tmp_path)])
    share_totals = pd.read_parquet(tmp_path / "result").groupby("dataset").share.sum()
    assert (
        list(share_totals) == pytest.approx([1] * len(share_totals))
        and len(share_totals) > 1
    )
