"""Rank-based significance tests for comparing search methods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import round_for_comparison
from foldwise.functions.tails import (
    chi_square_tail,
    normal_tail,
    zero_negligible_p_value,
    signed_rank_tails,
)
from foldwise.operators.experiments.trials import RUN_ORDER
from foldwise.operators.relational.ordering import ordered_scan
from foldwise.runtime import create_small_df

MAX_EXACT_PAIRS = 50


def paired_differences(
    trials: DataFrame, by: Sequence[str], method: str, baseline: str
) -> DataFrame:
    """Pair each group's `method` and `baseline` trials by run order and return their score `difference`."""
    compared_trials = trials.filter(col("method").isin(method, baseline)).select(
        *by, "method", *RUN_ORDER, "score"
    )
    signed_score = when(col("method") == method, col("score")).otherwise(-col("score"))
    return (
        ordered_scan(compared_trials, [*by, "method"], RUN_ORDER)
        .groupBy(*by, "position")
        .agg(
            when(count("*") == 2, round_for_comparison(F.sum(signed_score))).alias(
                "difference"
            )
        )
        .dropna(subset="difference")
    )


def signed_rank_test(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return Wilcoxon signed-rank sums and one- and two-sided p-values for each group's `difference` values.

    Zero differences are dropped. Small groups without ties use the exact distribution; the others use the
    normal approximation with tie correction.
    """
    difference = col("difference")
    ties = col("ties")
    tie_groups = pairs.groupBy(*by, F.abs(difference).alias("size")).agg(
        *aliased(ties=count_if(difference != 0), gains=count_if(difference > 0))
    )
    mid_rank = col("reached") - (ties - 1) / 2
    rank_sums = (
        ordered_scan(tie_groups, by, ["size"], sums={"reached": ties})
        .groupBy(*by)
        .agg(
            *aliased(
                n_pairs=F.sum(ties),
                w_plus=F.sum(col("gains") * mid_rank),
                w_minus=F.sum((ties - col("gains")) * mid_rank),
                variance=F.sum(ties * mid_rank * mid_rank) / 4,
                is_exact=(F.sum(ties) <= MAX_EXACT_PAIRS) & (F.max(ties) == 1),
            )
        )
    )

    def tail_probability(rank_sum: Column, opposite_sum: Column) -> Column:
        z = try_divide((rank_sum - opposite_sum) / 2, sqrt("variance"))
        return when(col("is_exact"), get("exact", rank_sum.cast("int"))).otherwise(
            normal_tail(z)
        )

    exact_tails = create_small_df(
        pairs.sparkSession,
        signed_rank_tails(MAX_EXACT_PAIRS),
        "n_pairs long, exact array<double>",
    )
    rank_sums = rank_sums.join(broadcast(exact_tails), "n_pairs", "left")
    w_plus = col("w_plus")
    w_minus = col("w_minus")
    one_sided_df = rank_sums.withColumns(
        {
            "p_greater": tail_probability(w_plus, w_minus),
            "p_less": tail_probability(w_minus, w_plus),
        }
    )
    p_two_sided = when(col("n_pairs") > 0, 2 * least("p_greater", "p_less", lit(0.5)))
    p_values = {
        "p_greater": col("p_greater"),
        "p_less": col("p_less"),
        "p_two_sided": p_two_sided,
    }
    return one_sided_df.select(
        *by,
        "n_pairs",
        w_plus,
        w_minus,
        *(
            zero_negligible_p_value(value).alias(name)
            for name, value in p_values.items()
        )
    )


def rank_complete_blocks(
    results: DataFrame,
    block_columns: Sequence[str],
    value_column: str,
    n_treatments: int,
) -> DataFrame:
    """Add a descending, 1-based `rank` within each block and drop blocks that are missing a treatment.

    `results` must have one row per block and treatment. Ties receive their average rank.
    """
    block_window = Window.partitionBy(*block_columns)
    rank_window = block_window.orderBy(desc(value_column))
    mid_rank = (F.rank().over(rank_window) + count("*").over(rank_window)) / 2
    ranked = results.withColumns(
        {"rank": mid_rank, "_size": count("*").over(block_window)}
    )
    return ranked.filter(col("_size") == n_treatments).drop("_size")


def friedman_test(
    ranked: DataFrame, by: Sequence[str], treatment_column: str
) -> DataFrame:
    """Return each treatment's `mean_rank` with its group's Friedman `chi2` and `p_value`.

    Expects the output of `rank_complete_blocks`. The statistic is corrected for ties, and is null if every
    block is fully tied.
    """
    rank = col("rank")
    treatment_stats = ranked.groupBy(*by, treatment_column).agg(
        *aliased(n_blocks=count("*"), mean_rank=avg(rank), mean_square=avg(rank * rank))
    )
    group_window = Window.partitionBy(*by)
    dof = col("dof")
    expected_rank = dof / 2 + 1
    ss_between = F.sum(F.pow(col("mean_rank") - expected_rank, 2)).over(group_window)
    ss_total = F.sum(col("mean_square") - expected_rank * expected_rank).over(
        group_window
    )
    return (
        treatment_stats.withColumn("dof", count("*").over(group_window) - 1)
        .withColumn("chi2", try_divide(dof * col("n_blocks") * ss_between, ss_total))
        .withColumn(
            "p_value", zero_negligible_p_value(chi_square_tail(col("chi2"), dof))
        )
        .drop("mean_square", "dof")
    )
