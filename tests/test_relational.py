"""Check that operators for large, skewed groups match simple reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, repeat
from pytest import approx

from foldwise.operators.evaluation.ranking import roc_auc
from foldwise.operators.experiments import convergence
from foldwise.operators.relational import joins
from foldwise.operators.relational.ordering import (
    BLOCK_COLUMN,
    mid_ranks,
    ordered_scan,
    assign_random_positions,
    assign_range_blocks,
    top_k,
)
from foldwise.operators.relational.quantiles import box_plot_statistics, quantiles
from foldwise.runtime import collect_bounded, create_small_df
from tests.support import brute_force
from tests.support.frames import rows

QUANTILE_LEVELS = [0.0, 0.05, 0.5, 0.5001, 0.75, 1.0]


@pytest.fixture(scope="module")
def local() -> pd.DataFrame:
    """Return skewed data with a hot key, a null key and a single-row group. About a third of the scores are tied."""
    rng, n = np.random.default_rng(3), 30_000
    groups = rng.choice(np.array(["hot", "a", "b", None]), n, p=[0.85, 0.1, 0.03, 0.02])
    groups[0] = "single"
    scores = np.where(rng.random(n) < 1 / 3, 9.0, rng.lognormal(0, 3, n))
    return pd.DataFrame(
        {
            "id": np.arange(n),
            "group": groups,
            "score": scores,
            "label": rng.integers(0, 2, n),
        }
    )


@pytest.fixture(scope="module")
def skewed(spark, local):
    return (
        spark.createDataFrame(pa.Table.from_pandas(local)).repartition(3).checkpoint()
    )


def split_by_group(pdf: pd.DataFrame) -> dict:
    return {
        None if pd.isna(name) else name: group
        for name, group in pdf.groupby("group", dropna=False)
    }


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_group_is_split_into_balanced_blocks(skewed, as_if_large):
    block_sizes = [
        size
        for _, size in assign_range_blocks(skewed, ["group"], ["score", "id"])
        .groupBy(BLOCK_COLUMN)
        .count()
        .collect()
    ]
    assert len(block_sizes) == 4 and max(block_sizes) < 0.4 * sum(block_sizes)


def test_running_totals_carry_across_blocks(skewed, local, as_if_large):
    cumulative_df = ordered_scan(
        skewed,
        ["group"],
        [desc("score"), "id"],
        sums={"seen": col("label")},
        maxima={"top": col("id")},
    )
    cumulative_pdf = cumulative_df.toPandas().set_index("id")
    for group in split_by_group(
        local.sort_values(["score", "id"], ascending=[False, True])
    ).values():
        actual = cumulative_pdf.loc[group.id]
        assert list(actual.position) == list(range(1, len(group) + 1)) and set(
            actual.group_rows
        ) == {len(group)}
        assert list(actual.seen) == list(group.label.cumsum()) and set(
            actual.seen_total
        ) == {group.label.sum()}
        assert list(actual.top) == list(group.id.cummax())


def test_tied_values_share_their_mean_rank(skewed, local, as_if_large):
    actual = {
        (row.group, row.score): row.mid_rank
        for row in mid_ranks(skewed, ["group"], "score").collect()
    }
    assert actual == dict(
        zip(
            zip(local.group, local.score),
            local.groupby("group", dropna=False).score.rank(),
        )
    )


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize("is_counted", [False, True])
def test_quantiles_are_exact(request, skewed, local, is_large, is_counted):
    if is_large:
        request.getfixturevalue("as_if_large")
    df = skewed.groupBy("group", "score").count() if is_counted else skewed
    actual = dict(
        quantiles(
            df, ["group"], "score", QUANTILE_LEVELS, "count" if is_counted else None
        ).collect()
    )
    assert actual == {
        name: approx(np.quantile(group.score, QUANTILE_LEVELS), rel=1e-12)
        for name, group in split_by_group(local).items()
    }


def test_box_plot_statistics_without_grouping_keys(spark, as_if_large):
    (row,) = box_plot_statistics(
        create_small_df(spark, [(1,), (2,), (3,), (10,), (None,)], "x int"), [], "x"
    ).collect()
    assert (row.n_values, row.minimum, row.q1, row.median, row.q3) == (
        4,
        1,
        1.75,
        2.5,
        4.75,
    )


def test_auc_is_exact_across_blocks(skewed, local, as_if_large):
    actual = {row.group: row.auc for row in roc_auc(skewed, ["group"]).collect()}
    expected = {
        name: approx(brute_force.auc(group.label, group.score))
        for name, group in split_by_group(local[1:]).items()
    }
    assert actual == expected | {"single": None}


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_with_and_without_a_map_side_limit(skewed, local, k):
    top_k_df = top_k(skewed, ["group"], [desc("score"), "id"], k)
    expected = (
        local.sort_values(["score", "id"], ascending=[False, True])
        .groupby("group", dropna=False)
        .head(k)
    )
    assert sorted(row.id for row in top_k_df.collect()) == sorted(expected.id)
    assert ("WindowGroupLimit" in get_physical_plan(top_k_df)) == (k == 3)


def test_random_order_depends_on_seed_but_not_partitioning(spark):
    def collect_positions(n_partitions, seed):
        return rows(
            assign_random_positions(
                spark.range(500, numPartitions=n_partitions), "id", seed
            )
        )

    baseline = collect_positions(1, 42)
    assert sorted(position for _, position, _ in baseline) == list(range(1, 501))
    assert baseline == collect_positions(7, 42) and baseline != collect_positions(1, 43)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("absent", 4), (None, 5)],
        "group string, fact int",
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["group"], how)
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "group", how))


def test_broadcast_join_depends_on_measured_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)

    def is_broadcast(text_length):
        lookup_df = spark.range(20).withColumn(
            "text", repeat(col("id").cast("string"), text_length)
        )
        return "BroadcastHashJoin" in get_physical_plan(
            joins.join_lookup(spark.range(100), lookup_df, ["id"])
        )

    assert is_broadcast(1) and not is_broadcast(1_000)


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "rows", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), "rows", limit=4)


def test_convergence_points_are_independent_of_study_chunking(
    spark, monkeypatch, as_if_large
):
    scores = [
        0.5,
        0.7,
        0.6,
        0.7,
        0.8,
        *(0.8 + 0.0002 * step for step in range(1, 21)),
        *[0.1] * 15,
    ]
    schema = "dataset string, model string, method string, fraction int, trial_no int, trial_id int, score double"
    trials_df = create_small_df(
        spark,
        [
            ("d", "m", "random", 100, trial_no, trial_no, score)
            for trial_no, score in enumerate(scores)
        ],
        schema,
    )
    monkeypatch.setattr(convergence, "TRIALS_PER_STRETCH", 4)
    (row,) = convergence.find_convergence_points(trials_df).collect()
    assert (row.n_trials, row.n_records, row.n_big_gains, row.last_big_gain) == (
        40,
        23,
        3,
        5,
    )
    assert (row.patience_at, row.plateau_at, row.ratio_at) == (21, 5, 21)
