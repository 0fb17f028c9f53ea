"""Jobs that analyse the hyperparameters in a tuning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.params import is_parseable
from foldwise.operators.experiments import parameters
from foldwise.operators.experiments.trials import explode_params
from foldwise.operators.relational.reshape import deduplicate_by_key
from foldwise.plans import inputs
from foldwise.sources.outputs import JobOutput
from foldwise.sources.tables import load_table

SEARCH_KEY = ["dataset", "model"]


def expand_trial_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each trial's parameter string into typed values and a normalized key, and write unparseable trials."""
    trials_df = load_table(spark, data_dir, "trials")
    unparseable_df = deduplicate_by_key(
        trials_df.filter(~is_parseable("params")), ["trial_id"], ["params"]
    )
    JobOutput(spark, output_dir, "expand_trial_params").table(
        unparseable_df, "unreadable"
    )
    return explode_params(
        deduplicate_by_key(trials_df, ["trial_id"], ["params"]), ["trial_id"]
    )


def param_tunability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain over the untuned baseline from tuning each parameter alone, and its share of the total gain."""
    return parameters.single_param_gains(
        inputs.full_data_trials(spark, data_dir, "params"), SEARCH_KEY
    )


def param_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much score variation each parameter explains within each Bayesian search."""
    bayes_trials_df = inputs.full_data_trials(spark, data_dir, "params").filter(
        col("method") == "bayes"
    )
    return parameters.explained_variation(bayes_trials_df, SEARCH_KEY)


def good_param_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric parameter's range over the top 20% of a search's trials, to narrow later searches."""
    search_trials_df = inputs.full_data_trials(spark, data_dir, "params").filter(
        col("method").isin("random", "bayes")
    )
    return parameters.top_param_ranges(search_trials_df, [*SEARCH_KEY, "method"])
