"""Hyperparameter importance and best-performing value ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    var_pop,
    when,
)

from foldwise.functions.columns import aliased
from foldwise.functions.numeric import round_for_comparison, integer_divide
from foldwise.functions.params import parse_params
from foldwise.operators.experiments.trials import (
    UNTUNED_METHOD,
    best_first_order,
    best_scores,
    explode_params,
)
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import first_per_group, ordered_scan
from foldwise.operators.relational.quantiles import quantiles
from foldwise.runtime import materialize

TOP_RANGE_QUANTILES = (0.05, 0.5, 0.95)


def single_param_gains(
    trials: DataFrame, by: Sequence[str], sweep_method: str = "sweep"
) -> DataFrame:
    """Compute the gain over each group's untuned baseline from changing a single parameter.

    Uses only the `sweep_method` trials that differ from the baseline in exactly one parameter value.
    `share` is `gain` as a fraction of the gain of the group's best trial across all methods.
    """
    untuned = first_per_group(
        trials.filter(col("method") == UNTUNED_METHOD), by, ["trial_id"]
    )
    baselines = untuned.select(
        *by, *aliased(base=parse_params("params"), base_score=col("score"))
    ).join(best_scores(trials, by).drop("n_trials"), list(by))
    changed = array_except("entries", "base")
    has_one_change = (col("entries.param") == col("base.param")) & (size(changed) == 1)
    best_trial = F.min(struct((-col("score")).alias("loss"), "trial_id"))
    gain = greatest(F.max("score") - F.max("base_score"), lit(0.0))
    return (
        join_lookup(
            trials.filter(col("method") == sweep_method), baselines, by, "inner"
        )
        .withColumn("entries", parse_params("params"))
        .withColumn("param", explode_outer(when(has_one_change, changed.param)))
        .dropna(subset="param")
        .groupBy(*by, "param")
        .agg(
            *aliased(
                n_trials=count("*"),
                best_trial_id=best_trial.trial_id,
                gain=gain,
                share=try_divide(gain, F.max("best_score") - F.max("base_score")),
            )
        )
    )


def explained_variation(
    trials: DataFrame, by: Sequence[str], n_bins: int = 5
) -> DataFrame:
    """Compute the fraction of score variance `explained` by each parameter, and its normalized `importance`.

    Numeric values are grouped into quantile bins; every other value forms its own group.
    """
    keys = [*by, "param"]
    number = col("number_value")
    n, mean = col("n"), col("mean")
    per_value = (
        explode_params(trials, [*by, "score"])
        .groupBy(*keys, "kind", "number_value", "text_value")
        .agg(
            *aliased(n=count("*"), mean=avg("score"), variance=var_pop("score")),
            *_min_max("score", "score"),
        )
    )
    ranked = ordered_scan(
        per_value,
        keys,
        ["number_value", "kind", "text_value"],
        sums={"numbers": when(number.isNotNull(), n), "rows": n, "scores": n * mean},
    )
    bin_index = when(
        number.isNotNull(),
        integer_divide(n_bins * (col("numbers") - n), col("numbers_total")),
    )
    deviation = mean - col("scores_total") / col("rows_total")
    per_bin = ranked.groupBy(*keys, "kind", "text_value", bin_index).agg(
        *aliased(
            n=F.sum(n),
            between=F.pow(F.sum(n * deviation), 2) / F.sum(n),
            total=F.sum(n * (col("variance") + deviation * deviation)),
        ),
        *_min_max("low", "high"),
    )
    variance_ratio = least(try_divide(F.sum("between"), F.sum("total")), lit(1.0))
    explained = when(
        F.min("low") < F.max("high"), round_for_comparison(variance_ratio)
    ).otherwise(0.0)
    per_param = per_bin.groupBy(*keys).agg(
        *aliased(n_trials=F.sum(n), explained=explained)
    )
    total_explained = F.sum("explained").over(Window.partitionBy(*by))
    return per_param.withColumn("importance", try_divide("explained", total_explained))


def top_param_ranges(
    trials: DataFrame, by: Sequence[str], top_percent: int = 20, at_least: int = 5
) -> DataFrame:
    """Compute the 5%, 50% and 95% quantiles of each numeric parameter over each group's top trials.

    With fewer than three values, the minimum and maximum replace the 5% and 95% quantiles.
    """
    position = col("position")
    is_top_trial = (position <= at_least) | (
        (position - 1) * 100 < col("group_rows") * top_percent
    )
    top_trials = ordered_scan(trials, by, best_first_order()).filter(is_top_trial)
    keys = [*by, "param"]
    numeric_values = materialize(
        explode_params(top_trials, by)
        .select(*keys, "number_value")
        .dropna(subset="number_value")
    )
    stats = numeric_values.groupBy(*keys).agg(
        count("*").alias("n_values"), *_min_max("number_value", "number_value")
    )
    has_few_values = col("n_values") < 3
    quantile_values = col("quantiles")
    return stats.join(
        quantiles(numeric_values, keys, "number_value", TOP_RANGE_QUANTILES), keys
    ).select(
        *keys,
        "n_values",
        *aliased(
            q05=when(has_few_values, col("low")).otherwise(quantile_values[0]),
            q50=quantile_values[1],
            q95=when(has_few_values, col("high")).otherwise(quantile_values[2]),
        ),
    )


def _min_max(min_column: str, max_column: str) -> list[Column]:
    return aliased(low=F.min(min_column), high=F.max(max_column))
