"""Profiling statistics for columns, class distributions and datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    log,
    log10,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from foldwise.functions.columns import column, double_array_literal, aliased
from foldwise.functions.missing import finite, present_text
from foldwise.functions.numeric import ratio_or_zero, sample_skewness
from foldwise.functions.tails import chi_square_tail, zero_negligible_p_value
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import top_k
from foldwise.operators.relational.quantiles import (
    QUARTILES,
    box_plot_statistics,
    quantile_columns,
)
from foldwise.operators.relational.reshape import join_null_safe, melt
from foldwise.operators.tables.statistics import value_counts
from foldwise.runtime import create_small_df

STRONG_SKEW = 1.0
# These settings give about 0.6% error in distinct counts and at most 0.1% rank error in quantiles.
DISTINCT_SKETCH_BITS = 15
QUANTILE_SKETCH_ACCURACY = 1_000


def column_profile(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return one row per column with missing, distinct and mode counts, plus moments and quartiles if numeric."""
    is_present = col("number").isNotNull() | col("text").isNotNull()
    agg_exprs = {
        "n_rows": F.sum("n_rows"),
        "n_missing": F.sum(when(~is_present, col("n_rows"))),
        "n_distinct": count_if(is_present),
        "top_count": F.max(when(is_present, col("n_rows"))),
    }
    counts = (
        value_counts(df, numeric, categorical)
        .groupBy("column_name")
        .agg(*aliased(**agg_exprs))
    )
    names_df = create_small_df(
        df.sparkSession,
        [(name,) for name in [*numeric, *categorical]],
        "column_name string",
    )
    profile = names_df.join(counts, "column_name", "left").fillna(0, list(agg_exprs))
    if not numeric:
        return profile
    n_zero = count_if(col("value") == 0).alias("n_zero")
    numeric_stats = box_plot_statistics(
        melt(df, [], numeric, finite), ["column_name"], "value", n_zero
    )
    stat_cols = ["n_zero", "mean", "stddev", "minimum", "q1", "median", "q3", "maximum"]
    return profile.join(
        numeric_stats.select("column_name", *stat_cols), "column_name", "left"
    )


def approximate_profile(
    df: DataFrame, group_cols: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute exact counts, min and max, and approximate distinct counts and quartiles, per group and column.

    The sketches are mergeable, so this takes a single scan and does not shuffle the input rows.
    """

    def build_stats_struct(name: str):
        value = finite(name) + 0.0
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        return struct(
            *aliased(
                column_name=lit(name),
                n_values=count(value),
                n_missing=count("*") - count(value),
                minimum=F.min(value),
                maximum=F.max(value),
                n_distinct=least(hll_sketch_estimate(sketch), count(value)),
                quantiles=percentile_approx(
                    value, double_array_literal(QUARTILES), QUANTILE_SKETCH_ACCURACY
                ),
            )
        )

    group_stats = df.groupBy(*group_cols).agg(
        array(*map(build_stats_struct, numeric)).alias("columns")
    )
    column_stats = group_stats.select(*group_cols, inline("columns"))
    return column_stats.select("*", *quantile_columns("q1", "median", "q3")).drop(
        "quantiles"
    )


def class_summary(df: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    """Summarize non-null labels per group: row count, class count, minority share, imbalance ratio and entropy."""
    class_size, total = col("count"), F.sum("count")
    entropy = log(total) - F.sum(class_size * log(class_size)) / total
    return (
        df.filter(column(label).isNotNull())
        .groupBy(*group_cols, column(label))
        .count()
        .groupBy(*group_cols)
        .agg(
            *aliased(
                n_labelled=total,
                n_classes=count("*").cast("int"),
                minority_share=F.min(class_size) / total,
                imbalance_ratio=F.max(class_size) / F.min(class_size),
                class_entropy=when(count("*") == 1, 0.0).otherwise(entropy),
            )
        )
    )


def class_shares(df: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    """Return one row per group and class with `n_rows`, `share` and the group's `class_summary` columns."""
    counts = (
        df.filter(column(label).isNotNull())
        .groupBy(*group_cols, column(label))
        .agg(count("*").alias("n_rows"))
    )
    joined_df = join_lookup(counts, class_summary(df, group_cols, label), group_cols)
    return joined_df.withColumn("share", col("n_rows") / col("n_labelled"))


def dataset_profile(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Profile each group's size, missing values, skewness and class balance from its `features` array and `label`."""
    feature_stats = (
        df.select(*group_cols, posexplode("features").alias("position", "element"))
        .withColumn("value", finite("element"))
        .groupBy(*group_cols, "position")
        .agg(*aliased(n_present=count("value"), skew=sample_skewness("value")))
        .groupBy(*group_cols)
        .agg(
            *aliased(
                n_features=count("*").cast("int"),
                mean_present=avg("n_present"),
                least_present=F.min("n_present"),
                n_skew_pos=count_if(col("skew") > STRONG_SKEW).cast("int"),
                n_skew_neg=count_if(col("skew") < -STRONG_SKEW).cast("int"),
            )
        )
    )
    sizes = df.groupBy(*group_cols).agg(count("*").alias("n_samples"))
    profile = join_null_safe(
        join_null_safe(sizes, feature_stats, group_cols),
        class_summary(df, group_cols, "label"),
        group_cols,
    )
    n_samples = col("n_samples")
    return profile.fillna(
        0, ["n_features", "n_skew_pos", "n_skew_neg", "n_classes"]
    ).select(
        *group_cols,
        "n_samples",
        "n_features",
        ((n_samples - col("mean_present")) / n_samples).alias("missing_mean"),
        ((n_samples - col("least_present")) / n_samples).alias("missing_max"),
        "n_skew_pos",
        "n_skew_neg",
        log10(col("n_features") / n_samples).alias("log_ratio"),
        "n_classes",
        "minority_share",
        "imbalance_ratio",
        "class_entropy",
    )


def label_association(
    df: DataFrame, columns: Sequence[str], max_categories: int = 10
) -> DataFrame:
    """Run Pearson's chi-square independence test against a 0/1 `label` for columns with 2 to `max_categories` values.

    Returns one row per tested column and category, with its `positive_share` and the column's `chi2`, `dof` and
    `p_value`. Yates's continuity correction is applied to 2x2 contingency tables.
    """
    counts = (
        melt(df, ["label"], columns, present_text, value="category")
        .dropna(subset="category")
        .groupBy("column_name", "category")
        .agg(*aliased(n_rows=count("*"), positives=F.sum("label")))
    )
    # One extra category is enough to detect columns over the limit, and the cap keeps the window partitions small.
    capped_df = top_k(counts, ["column_name"], ["category"], max_categories + 1)
    column_window = Window.partitionBy("column_name")
    eligible_df = capped_df.withColumns(
        {
            "dof": (count("*").over(column_window) - 1).cast("int"),
            "rate": F.sum("positives").over(column_window)
            / F.sum("n_rows").over(column_window),
        }
    ).filter(col("dof").between(1, max_categories - 1))

    expected = col("n_rows") * col("rate")
    correction = when(col("dof") == 1, 0.5).otherwise(0.0)
    deviation = greatest(F.abs(col("positives") - expected) - correction, lit(0.0))
    chi2_contribution = ratio_or_zero(
        deviation * deviation, expected * (1 - col("rate"))
    )
    return eligible_df.withColumn(
        "chi2", F.sum(chi2_contribution).over(column_window)
    ).select(
        "column_name",
        "category",
        "n_rows",
        (col("positives") / col("n_rows")).alias("positive_share"),
        "chi2",
        "dof",
        zero_negligible_p_value(chi_square_tail(col("chi2"), col("dof"))).alias(
            "p_value"
        ),
    )
