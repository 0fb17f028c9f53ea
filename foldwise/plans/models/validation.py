"""Jobs that cross-validate fixed model configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, stddev_pop

from foldwise.functions import metrics
from foldwise.functions.columns import map_lookup, aliased
from foldwise.operators.evaluation.reports import measure
from foldwise.operators.experiments.portfolios import volatility_score
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import FIT_KEY, CachingCrossValidator
from foldwise.operators.relational.reshape import pivot_values
from foldwise.operators.search.curves import auc_by_sample_size
from foldwise.operators.search.portfolio import as_documents, best_first, leaders_first
from foldwise.operators.tables.sampling import fold_from_position
from foldwise.plans import inputs
from foldwise.runtime import materialize, create_small_df, together
from foldwise.sources.outputs import JobOutput

UNTUNED_MODELS = [
    Config(family, family) for family in ("logistic", "forest", "boosting")
]
# A screened portfolio starts with the best entry from each of these model family groups, in this order.
FAMILY_GROUPS = (
    ("logistic", "discriminant"),
    ("naive_bayes",),
    ("tree", "forest"),
    ("boosting",),
)
SCREENED_PORTFOLIO_SIZE = 30


def oof_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the labelled loans out of fold with every runnable portfolio entry, using five folds.

    Writes the predictions for ensembling, per-fold AUC and fit time, and a summary of each entry.
    """
    portfolio = inputs.portfolio(spark, data_dir)
    validator = CachingCrossValidator(inputs.load_folded_loans(spark, data_dir))
    predictions = validator.cross_validate(portfolio.runnable)
    fold_metrics = materialize(
        validator.report()
        .join(measure(predictions, FIT_KEY), FIT_KEY, "left")
        .drop("task")
    )
    summary_aggs = aliased(
        mean_auc=avg("auc"), std_auc=stddev_pop("auc"), fit_seconds=F.sum("fit_seconds")
    )
    written_tables = JobOutput(spark, output_dir, "oof_predict").tables(
        predictions=predictions.select(
            "row_id", "name", col("label").cast("int"), "fold", "score"
        ),
        fold_scores=fold_metrics,
        entries=portfolio.table(spark).join(
            fold_metrics.groupBy("name").agg(*summary_aggs), "name", "left"
        ),
    )
    return written_tables["predictions"]


def evaluate_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_folds: int = 3
) -> DataFrame:
    """Cross-validate untuned models on every dataset as a baseline for hyperparameter tuning.

    Datasets too small for `n_folds` folds still appear in the results, with null scores. Writes the results
    as CSV partitioned by dataset and model, plus a summary.
    """
    labelled = inputs.task_rows(spark, data_dir).filter(col("label").isin(0, 1))
    data = FoldedExamples(
        inputs.build_shuffled_examples(inputs.filter_trainable_rows(labelled, n_folds)),
        fold_from_position(n_folds),
    )
    fold_metrics = measure(
        CachingCrossValidator(data).cross_validate(UNTUNED_MODELS),
        FIT_KEY,
        accuracy=metrics.accuracy(),
        f1=metrics.f1(),
    )
    summary_aggs = [
        agg_fn(metric).alias(f"{prefix}_{metric}")
        for metric in ("auc", "accuracy", "f1")
        for prefix, agg_fn in (("mean", avg), ("std", stddev_pop))
    ]
    model_names = explode(lit([config.name for config in UNTUNED_MODELS])).alias("name")
    all_pairs = (
        labelled.groupBy("task")
        .agg(count("*").alias("n_rows"))
        .select("task", model_names, "n_rows")
    )
    scored = all_pairs.join(
        fold_metrics.groupBy("task", "name").agg(*summary_aggs),
        ["task", "name"],
        "left",
    )
    results = materialize(
        scored.withColumnsRenamed({"task": "dataset", "name": "model"})
    )
    output = JobOutput(spark, output_dir, "evaluate_defaults")
    together(
        spark,
        lambda: output.table(results, "results", "csv", ["dataset", "model"]),
        lambda: output.table(results, "summary", "csv"),
    )
    return results


def portfolio_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the portfolio entries on all datasets and rank them to build a stable, diverse portfolio.

    Writes the entry-by-dataset score matrix, the entries (including any that cannot run), and the new JSON portfolio.
    """
    portfolio = inputs.portfolio(spark, data_dir)
    examples = inputs.build_shuffled_examples(
        inputs.filter_trainable_rows(inputs.task_rows(spark, data_dir))
    )
    validator = CachingCrossValidator(FoldedExamples(examples, fold_from_position(3)))
    fold_metrics = measure(validator.cross_validate(portfolio.runnable), FIT_KEY)
    all_pairs = create_small_df(
        spark,
        [(entry.name, task) for entry in portfolio.entries for task in examples.sizes],
        "name string, task string",
    )
    aucs = materialize(
        all_pairs.join(
            fold_metrics.groupBy("name", "task").agg(avg("auc").alias("auc")),
            ["name", "task"],
            "left",
        )
    )
    overall_scores = aucs.groupBy("name").agg(
        *aliased(global_avg=avg("auc"), final_score=volatility_score("auc"))
    )

    score_by_name = {
        row.name: row.final_score for row in overall_scores.dropna().collect()
    }
    ranked = best_first(
        {
            config: score_by_name[config.name]
            for config in portfolio.runnable
            if config.name in score_by_name
        }
    )
    selected = leaders_first(ranked, FAMILY_GROUPS)[:SCREENED_PORTFOLIO_SIZE]
    position = map_lookup(
        "name", {config.name: rank for rank, config in enumerate(selected, start=1)}
    )

    auc_matrix = pivot_values(
        aucs,
        ["name"],
        "task",
        {task: f"auc_{task}" for task in examples.sizes},
        F.max("auc"),
    )
    output = JobOutput(spark, output_dir, "portfolio_screening")
    output.document(as_documents(selected), "portfolio.json")
    output.tables(
        "csv",
        matrix=auc_matrix.join(overall_scores, "name"),
        entries=portfolio.table(spark),
        fits=validator.report(),
    )
    return (
        aucs.join(overall_scores, "name")
        .withColumn("position", position.cast("int"))
        .withColumnRenamed("task", "dataset")
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC of logistic regression at increasing sample sizes for each dataset."""
    labelled = inputs.task_rows(spark, data_dir).filter(col("label").isin(0, 1))
    curve = auc_by_sample_size(labelled, Config("logistic", "logistic"))
    return curve.withColumnsRenamed({"task": "dataset", "percent": "fraction"})
