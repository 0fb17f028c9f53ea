"""Filter, rank, join and explode trial tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    inline_outer,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from foldwise.functions.columns import ColumnOrName, column, aliased
from foldwise.functions.missing import is_finite
from foldwise.functions.numeric import (
    MAD_TO_STDDEV,
    array_mean,
    array_median,
    round_for_comparison,
)
from foldwise.functions.params import config_key, parse_params
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import top_k
from foldwise.operators.relational.reshape import deduplicate_by_key, melt

STUDY_KEY_COLUMNS = ("dataset", "model", "method", "fraction")
RUN_ORDER = ("trial_no", "trial_id")
UNTUNED_METHOD = "default"
SEARCH_METHODS = ("random", "grid", "bayes")
DEFAULT_THETA = 0.25


def is_scored() -> Column:
    """Return whether a trial completed with a finite score."""
    return (col("state") == "COMPLETE") & is_finite("score")


def scored_trials(trial_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated scored trials of a raw log, with the standard columns and `extra_columns`."""
    return deduplicate_by_key(
        trial_log.filter(is_scored()),
        RUN_ORDER,
        [*STUDY_KEY_COLUMNS, "config_id", "score", *extra_columns],
    )


def best_first_order() -> list[Column]:
    """Return sort keys that order trials by descending score, breaking ties by earliest run."""
    return [desc("score"), *map(col, RUN_ORDER)]


def best_scores(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `best_score` and `n_trials` for each group."""
    return trials.groupBy(*by).agg(
        *aliased(best_score=F.max("score"), n_trials=count("*"))
    )


def fold_score_rules(
    scores: ColumnOrName, theta: float = DEFAULT_THETA
) -> dict[str, Column]:
    """Build three aggregates of a fold score array; `stable` and `robust` penalize variation across folds."""
    mean = array_mean(scores)
    median = array_median(scores)

    def absolute_deviations(centre: Column) -> Column:
        return zip_with(
            scores, array_repeat(centre, size(scores)), lambda x, y: F.abs(x - y)
        )

    stddev = sqrt(array_mean(transform(absolute_deviations(mean), lambda x: x * x)))
    return {
        "mean": mean,
        "stable": mean - theta * stddev,
        "robust": median - MAD_TO_STDDEV * array_median(absolute_deviations(median)),
    }


def rank_by_fold_scores(
    trials: DataFrame, k: int = 5, theta: float = DEFAULT_THETA
) -> DataFrame:
    """Return the top `k` trials per study and `rule`, among those whose fold scores are all finite."""
    rules = fold_score_rules("fold_scores", theta)
    n_finite = size(F.filter("fold_scores", lambda score: is_finite(score)))
    valid_trials = trials.filter((n_finite > 0) & (n_finite == size("fold_scores")))
    rule_scores = melt(
        valid_trials,
        [*STUDY_KEY_COLUMNS, *RUN_ORDER],
        list(rules),
        rules.get,
        name="rule",
    )
    return top_k(
        rule_scores,
        [*STUDY_KEY_COLUMNS, "rule"],
        [round_for_comparison("value").desc(), *RUN_ORDER],
        k,
    )


def explode_fold_scores(trials: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode `fold_scores` into one `fold_score` row per trial and `fold`, dropping non-finite scores."""
    return trials.select(
        *id_columns, posexplode("fold_scores").alias("fold", "fold_score")
    ).filter(is_finite("fold_score"))


def explode_params(trials: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode parseable `params` into one typed row per trial and parameter, with the trial's `config_key`."""
    return (
        trials.select(*id_columns, parse_params("params").alias("_entries"))
        .withColumn("config_key", config_key("_entries"))
        # Use inline_outer so Spark does not infer a filter that parses every string a second time.
        .select(*id_columns, inline_outer("_entries"), "config_key")
        .dropna(subset="param")
    )


def align_scores(
    dfs: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    value_column: str = "score",
    how: str = "inner",
) -> DataFrame:
    """Join DataFrames that have one row per key, naming each value column after its entry in `dfs`.

    An `inner` join keeps keys present in every DataFrame; a `full` join keeps keys present in any.
    """
    score_dfs = (
        df.select(*join_keys, column(value_column).alias(name))
        for name, df in dfs.items()
    )
    return reduce(lambda left, right: left.join(right, list(join_keys), how), score_dfs)


def match_configs(
    trials: DataFrame, configs: DataFrame, on: Sequence[str], keep: bool = True
) -> DataFrame:
    """Return the trials that match `configs`, or the unmatched ones if `keep` is false. The join is null-safe."""
    join_key = struct(*on).alias("_signature")
    config_keys = configs.select(join_key).distinct()
    filtered_trials = join_lookup(
        trials.select("*", join_key),
        config_keys,
        ["_signature"],
        "left_semi" if keep else "left_anti",
    )
    return filtered_trials.drop("_signature")
