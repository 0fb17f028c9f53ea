"""Jobs that select default configurations from a tuning history and measure how much tuning improves on them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from foldwise.functions.columns import aliased
from foldwise.functions.params import config_key, parse_params
from foldwise.operators.experiments import defaults, tunability
from foldwise.operators.experiments import trials as trial_tables
from foldwise.operators.experiments.trials import SEARCH_METHODS, STUDY_KEY_COLUMNS
from foldwise.operators.relational.quantiles import box_plot_statistics
from foldwise.plans import inputs
from foldwise.runtime import materialize, together
from foldwise.sources.outputs import JobOutput

# Defaults are selected per algorithm and data fraction.
ALGORITHM_KEY = ["model", "fraction"]
SAMPLE_FRACTIONS = (25, 50, 75)


def tunability_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each search's gain per dataset over the best shared default from the random search trials.

    Writes the report as CSV partitioned by data fraction, and the defaults with their parameters.
    """
    search_trials_df = materialize(
        inputs.trials(spark, data_dir).filter(col("method").isin(*SEARCH_METHODS))
    )
    defaults_df = materialize(
        defaults.shared_default(
            search_trials_df.filter(col("method") == "random"), ALGORITHM_KEY
        )
    )
    default_auc = col("default_score")
    best_auc = col("best_score")
    report_df = tunability.tunability(search_trials_df, defaults_df).select(
        "dataset",
        *ALGORITHM_KEY,
        "method",
        "default_config_id",
        *aliased(
            reference_auc=default_auc,
            best_auc=best_auc,
            reference_risk=1 - default_auc,
            best_risk=1 - best_auc,
        ),
        "tunability",
        "n_trials",
    )
    group_columns = [*ALGORITHM_KEY, "config_id"]
    default_params_df = (
        _match_default_trials(
            _load_random_trials(spark, data_dir, "params"), defaults_df
        )
        .groupBy(group_columns)
        .agg(F.min(config_key(parse_params("params"))).alias("params"))
    )
    output = JobOutput(spark, output_dir, "tunability_report")
    saved_report_df, _ = together(
        spark,
        lambda: output.table(report_df, "report", "csv", ["fraction"]),
        lambda: output.table(default_params_df, "defaults", "csv"),
    )
    return saved_report_df


def best_default(
    spark: SparkSession,
    data_dir: str,
    custom_rules: Mapping[str, defaults.Aggregate] | None = None,
) -> DataFrame:
    """Find each algorithm's best configuration across datasets under seven aggregates and any `custom_rules`."""
    trials_df = inputs.trials(spark, data_dir).filter(
        col("method").isin("random", "grid")
    )
    return defaults.best_defaults(
        trials_df, ["model", "method", "fraction"], custom_rules
    )


def consensus_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one default per algorithm from the best trials of Bayesian searches, which share no configurations."""
    bayes_trials_df = inputs.full_data_trials(spark, data_dir, "params").filter(
        col("method") == "bayes"
    )
    return defaults.consensus_params(bayes_trials_df, ["model"])


def match_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random search trials that used their algorithm's shared default configuration."""
    trials_df = materialize(_load_random_trials(spark, data_dir))
    matched_df = _match_default_trials(
        trials_df, defaults.shared_default(trials_df, ALGORITHM_KEY)
    )
    return matched_df.select("trial_id", *STUDY_KEY_COLUMNS, "config_id", "score")


def score_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-default random trial's absolute and percentage gap to the shared default on its dataset."""
    gaps_df = tunability.gaps_to_default(
        materialize(_load_random_trials(spark, data_dir)), ALGORITHM_KEY
    )
    return gaps_df.select(
        "trial_id",
        "dataset",
        *ALGORITHM_KEY,
        "config_id",
        "default_score",
        "gap",
        "gap_pct",
    )


def score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of `score_differences` per dataset, algorithm and data fraction."""
    group_columns = ["dataset", *ALGORITHM_KEY]
    stats_df = box_plot_statistics(
        score_differences(spark, data_dir),
        group_columns,
        "gap",
        avg("gap_pct").alias("mean_pct"),
    )
    metric_columns = [
        "mean",
        "stddev",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        "mean_pct",
    ]
    return stats_df.select(
        *group_columns,
        col("n_values").alias("n_gaps"),
        *(F.round(name, 12).alias(name) for name in metric_columns),
    )


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the untuned baseline, the shared default, random search and Bayesian search."""
    return tunability.method_comparison(inputs.full_data_trials(spark, data_dir))


def tuning_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, each search method outperforms the untuned baseline."""
    return tunability.win_rates(inputs.full_data_trials(spark, data_dir))


def data_size_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best score on 25%, 50%, 75% and 100% of the data."""
    return tunability.best_by_fraction(
        inputs.trials(spark, data_dir), ["dataset", "model", "method"], SAMPLE_FRACTIONS
    )


def align_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each random search configuration's scores on 25% and 100% of a dataset with a full outer join."""
    scores_df = defaults.config_scores(
        _load_random_trials(spark, data_dir), ALGORITHM_KEY
    )
    scores_by_fraction = {
        f"score_{fraction}": scores_df.filter(col("fraction") == fraction)
        for fraction in (25, tunability.FULL_DATA)
    }
    return trial_tables.align_scores(
        scores_by_fraction, ["dataset", "model", "config_id"], how="full"
    )


def _load_random_trials(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return inputs.trials(spark, data_dir, *extra_columns).filter(
        col("method") == "random"
    )


def _match_default_trials(trials_df: DataFrame, defaults_df: DataFrame) -> DataFrame:
    configs_df = defaults_df.withColumnRenamed("default_config_id", "config_id")
    return trial_tables.match_configs(
        trials_df, configs_df, [*ALGORITHM_KEY, "config_id"]
    )
