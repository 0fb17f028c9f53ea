"""Jobs that use external benchmark results to build summaries, portfolios, and shortlists for new datasets."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    format_string,
    when,
)

from foldwise.functions.columns import map_lookup, aliased
from foldwise.functions.missing import finite, is_finite
from foldwise.functions.numeric import round_for_comparison
from foldwise.operators.experiments import portfolios, translation
from foldwise.operators.experiments.shortlists import PastResults, rule_shortlist
from foldwise.operators.experiments.translation import (
    CONFIG_KEY_COLUMNS,
    PARAMETER_COLUMNS,
)
from foldwise.operators.relational.ordering import first_per_group, top_k
from foldwise.operators.relational.quantiles import box_plot_statistics
from foldwise.operators.relational.reshape import deduplicate_by_key
from foldwise.operators.tables.cleaning import recode_values
from foldwise.runtime import collect_bounded, materialize
from foldwise.sources.outputs import JobOutput
from foldwise.sources.portfolio_files import MAX_PORTFOLIO_ENTRIES
from foldwise.sources.tables import load_table

# Composite portfolio: excluded models, models that share a quota, and per-model quotas.
EXCLUDED_MODELS = ("cat_trees", "svm")
SHARED_QUOTAS = {"fast_forest": "forest"}
COMPOSITE_QUOTAS = {"boost": 15, "gbm": 11, "forest": 11}
OTHER_QUOTA = 10
N_CANDIDATES = 70
# Coverage portfolio: per-model quotas, and the per-model limit on configurations evaluated on only one dataset.
COVERAGE_QUOTAS = {"boost": 8, "gbm": 8, "knn": 8, "elastic_net": 6}
MAX_SINGLE_DATASET = 4
MIN_PER_MODEL = 3


def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of AUC and the mean fit time per dataset and model."""
    group_columns = ["dataset_id", "model"]
    scored_df = _load_results(spark, data_dir).filter(is_finite("auc"))
    extra_aggregates = aliased(
        n_configs=count_distinct("param_index"), mean_fit_time=avg(finite("fit_time"))
    )
    dataset_names_df = load_table(spark, data_dir, "bench_datasets").select(
        "dataset_id", "dataset_name"
    )
    metric_columns = [
        "mean",
        "stddev",
        "stderr",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        "mean_fit_time",
    ]
    return (
        box_plot_statistics(scored_df, group_columns, "auc", *extra_aggregates)
        .join(dataset_names_df, "dataset_id", "left")
        .select(
            *group_columns,
            "dataset_name",
            col("n_values").alias("n_rows"),
            "n_configs",
            *metric_columns
        )
    )


def translate_bench_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map benchmark configurations to this library's parameter names and write unmapped entries as CSV."""
    params_df = deduplicate_by_key(
        _load_params(spark, data_dir), CONFIG_KEY_COLUMNS, PARAMETER_COLUMNS
    )
    JobOutput(spark, output_dir, "translate_bench_params").table(
        translation.untranslated(params_df), "untranslated", "csv"
    )
    return translation.translate_params(params_df)


def portfolio_from_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select up to 50 configurations by AUC and stability, subject to per-model quotas.

    Writes the portfolio as JSON with and without scores, and candidates skipped as duplicates or missing parameters.
    """
    sort_order = [round_for_comparison("score").desc(), *CONFIG_KEY_COLUMNS]
    scores_df = portfolios.composite_scores(_load_results(spark, data_dir), "auc")
    eligible_df = scores_df.filter(~col("model").isin(*EXCLUDED_MODELS)).withColumn(
        "pool", recode_values("model", SHARED_QUOTAS)
    )
    quota = recode_values("pool", COMPOSITE_QUOTAS, OTHER_QUOTA)
    top_configs_df = top_k(
        portfolios.apply_group_quotas(
            eligible_df, "pool", sort_order, quota, N_CANDIDATES
        ),
        [],
        sort_order,
        N_CANDIDATES,
    )
    candidates_df = materialize(
        portfolios.attach_params(top_configs_df, _load_params(spark, data_dir))
    )
    deduplicated_df = portfolios.deduplicate_configs(
        candidates_df.filter("has_params"), sort_order
    )
    portfolio_df = materialize(
        top_k(deduplicated_df, [], sort_order, MAX_PORTFOLIO_ENTRIES)
        .withColumn(
            "name",
            format_string("%s_top%d_param%d", "model", "position", "param_index"),
        )
        .withColumnsRenamed({"mean": "auc_mean", "score": "composite"})
    )

    metric_columns = ["n_evaluations", "auc_mean", "cv", "composite"]
    skip_reason = (
        when(col("has_params"), "duplicate").otherwise("absent").alias("reason")
    )
    output = JobOutput(spark, output_dir, "portfolio_from_benchmark")
    output.document(_entries(portfolio_df), "portfolio.json")
    output.document(
        _entries(portfolio_df, metric_columns), "portfolio_with_scores.json"
    )
    output.table(
        candidates_df.join(
            deduplicated_df, list(CONFIG_KEY_COLUMNS), "left_anti"
        ).select(*CONFIG_KEY_COLUMNS, skip_reason),
        "skipped",
        "csv",
    )
    return portfolio_df.select("position", "name", *CONFIG_KEY_COLUMNS, *metric_columns)


def portfolio_by_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each model's top configurations by a score that rewards consistent accuracy across many datasets.

    Writes the portfolio as JSON and a summary of its scores per model.
    """
    sort_order = [
        round_for_comparison("score").desc(),
        desc("n_datasets"),
        "param_index",
    ]
    results_df = _load_results(spark, data_dir).filter(
        is_finite("auc") & col("model").isin(*COVERAGE_QUOTAS)
    )
    candidates_df = portfolios.attach_params(
        portfolios.coverage_scores(results_df, "acc"), _load_params(spark, data_dir)
    )
    deduplicated_df = materialize(
        portfolios.deduplicate_configs(candidates_df.filter("has_params"), sort_order)
    )
    is_single_dataset = col("n_datasets") == 1
    single_dataset_df = top_k(
        deduplicated_df.filter(is_single_dataset),
        ["model"],
        sort_order,
        MAX_SINGLE_DATASET,
    ).drop("position")
    eligible_df = (
        deduplicated_df.filter(~is_single_dataset)
        .union(single_dataset_df)
        .withColumnRenamed("mean", "mean_acc")
    )
    quota = map_lookup("model", COVERAGE_QUOTAS)
    portfolio_df = materialize(
        portfolios.apply_group_quotas(
            eligible_df, "model", sort_order, quota, max(COVERAGE_QUOTAS.values())
        )
    )

    aggregates = aliased(
        n_configs=count("*"),
        mean=avg("score"),
        minimum=F.min("score"),
        maximum=F.max("score"),
    )
    output = JobOutput(spark, output_dir, "portfolio_by_coverage")
    output.document(
        _entries(
            portfolio_df.withColumn("name", concat_ws("_param", *CONFIG_KEY_COLUMNS))
        ),
        "portfolio.json",
    )
    output.table(
        portfolio_df.groupBy("model").agg(*aggregates), "scores_per_model", "csv"
    )
    return portfolio_df.select(
        "model", "position", "param_index", "n_datasets", "mean_acc", "score"
    )


def portfolio_with_minimums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the most widely tested configurations, deduplicated by behaviour, with at least three per model.

    Writes the full ranking as CSV and the selected configurations as JSON.
    """
    sort_order = [
        desc("n_datasets"),
        round_for_comparison("mean_acc").desc(),
        *CONFIG_KEY_COLUMNS,
    ]
    scores_df = portfolios.breadth_scores(
        _load_results(spark, data_dir), "acc"
    ).withColumnRenamed("mean", "mean_acc")
    ranking_df = materialize(
        first_per_group(scores_df, ["model", "behaviour"], sort_order).drop("behaviour")
    )
    portfolio_df = portfolios.select_with_group_minimums(
        ranking_df, "model", sort_order, MIN_PER_MODEL, MAX_PORTFOLIO_ENTRIES
    )
    output = JobOutput(spark, output_dir, "portfolio_with_minimums")
    output.table(ranking_df.orderBy(sort_order), "ranking", "csv")
    return output.table(
        portfolio_df.select("position", *ranking_df.columns, "reason"), "chosen", "json"
    )


def shortlist_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten portfolio entries best suited to each dataset's row count, feature count and class balance."""
    datasets_df, portfolio_df = (
        load_table(spark, data_dir, name) for name in ("bench_datasets", "portfolio")
    )
    return rule_shortlist(datasets_df, portfolio_df, "dataset_id").select(
        "dataset_id", "position", "name", "score"
    )


def shortlist_by_similarity(
    spark: SparkSession, data_dir: str, size: int = 12
) -> DataFrame:
    """For each dataset without results, return the configurations that performed best on similar datasets."""
    predictions_df = _load_past_results(spark, data_dir).predicted_scores()
    shortlist_df = top_k(
        predictions_df,
        ["dataset_id"],
        [round_for_comparison("predicted").desc(), *CONFIG_KEY_COLUMNS],
        size,
    )
    return shortlist_df.select(
        "dataset_id", "position", *CONFIG_KEY_COLUMNS, "predicted", "n_datasets"
    )


def shortlist_by_neighbours(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """For each dataset without results, return the top configurations by votes from its three nearest neighbours."""
    votes_df = _load_past_results(spark, data_dir).neighbour_votes()
    return top_k(
        votes_df, ["dataset_id"], [desc("votes"), *CONFIG_KEY_COLUMNS], size
    ).select("dataset_id", "position", *CONFIG_KEY_COLUMNS, "votes")


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bench_results")


def _load_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bench_params")


def _load_past_results(spark: SparkSession, data_dir: str) -> PastResults:
    return PastResults(
        load_table(spark, data_dir, "bench_datasets"), _load_results(spark, data_dir)
    )


def _entries(portfolio_df: DataFrame, metric_columns: Sequence[str] = ()) -> list[dict]:
    """Collect the selected configurations as portfolio file entries."""
    translated_columns = aliased(
        family=translation.translated_family(), params=translation.settings_json()
    )
    rows = collect_bounded(
        portfolio_df.select("position", "name", *translated_columns, *metric_columns),
        "portfolio entries",
    )
    return [
        {"name": row.name, "class": row.family, "params": json.loads(row.params)}
        | {name: row[name] for name in metric_columns}
        for row in sorted(rows)
    ]
