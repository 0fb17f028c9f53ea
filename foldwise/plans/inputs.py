"""Table loaders, feature column definitions and row filters shared by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from foldwise.functions.missing import is_finite
from foldwise.operators.experiments.trials import scored_trials
from foldwise.operators.experiments.tunability import FULL_DATA
from foldwise.operators.learning.examples import Examples, FeatureLayout, fit_layout
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.relational.ordering import assign_random_positions
from foldwise.operators.relational.reshape import deduplicate_by_key
from foldwise.operators.search.portfolio import Portfolio
from foldwise.operators.tables.labels import LabelMapping
from foldwise.operators.tables.sampling import DEFAULT_SEED, fold_from_position
from foldwise.sources.tables import load_table

NUMERIC_FEATURES = (
    "age",
    "term_months",
    "dependents",
    "bureau_score",
    "income",
    "amount",
    "amount_gross",
    "debt_ratio",
    "on_time_pct",
    "balance",
)
CATEGORY_FEATURES = ("purpose", "housing", "savings", "employer", "sex")
FEATURES = NUMERIC_FEATURES + CATEGORY_FEATURES
NUMERIC_LAYOUT = FeatureLayout(NUMERIC_FEATURES)
DEFAULTED_LABEL_MAPPING = LabelMapping("defaulted", ("no", "yes"))
ID_AND_TARGETS = ("row_id", "defaulted", "profit")
LOT_NUMERIC_FEATURES = (
    "weight_kg",
    "size_mm",
    "sugar",
    "firmness",
    "moisture",
    "store_temp",
    "blemishes",
    "storage_days",
)
LOT_CATEGORY_FEATURES = ("variety", "region", "grower")
GRADES = ("compost", "drying", "juice", "premium", "table")
# Sentinel values that represent missing data.
MISSING_VALUE_SENTINELS = {"bureau_score": 0}
# Datasets with fewer rows than this in either class are too small for validation.
MIN_CLASS_ROWS = 10


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw training table."""
    return load_table(spark, data_dir, "loans")


def load_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load loans with a known outcome, setting `label` to 1 if the loan defaulted and 0 otherwise."""
    return DEFAULTED_LABEL_MAPPING.transform(load_loans(spark, data_dir))


def load_folded_loans(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> FoldedExamples:
    """Load the labelled loans with all features and assign them to stratified folds."""
    loans = load_labelled_loans(spark, data_dir)
    examples = Examples.of_table(
        loans, fit_layout(loans, NUMERIC_FEATURES, CATEGORY_FEATURES), seed
    )
    return FoldedExamples(examples, fold_from_position(n_folds), "median", seed=seed)


def load_loans_with_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load loans with a finite profit, using it as the regression `label`."""
    return (
        load_loans(spark, data_dir)
        .filter(is_finite("profit"))
        .withColumn("label", col("profit"))
    )


def new_loans(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load `row_id` and the requested columns (all by default) of the loans to score, deduplicating resent rows."""
    raw_loans = load_table(spark, data_dir, "new_loans")
    return deduplicate_by_key(
        raw_loans, ["row_id"], raw_loans.columns if columns is None else columns
    )


def new_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the harvest lots to score, deduplicating resent rows."""
    return load_table(spark, data_dir, "new_lots").distinct()


def task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the encoded datasets, renaming the `dataset` column to `task`."""
    return load_table(spark, data_dir, "task_rows").withColumnRenamed("dataset", "task")


def filter_trainable_rows(
    df: DataFrame, min_class_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Keep rows with a 0/1 label from tasks that have at least `min_class_rows` rows in each class."""
    labelled = df.filter(col("label").isin(0, 1))
    minority_count = least(F.sum("label"), F.sum(1 - col("label")))
    task_counts = labelled.groupBy("task").agg(minority_count.alias("smaller_class"))
    return join_lookup(
        labelled,
        task_counts.filter(col("smaller_class") >= min_class_rows),
        ["task"],
        "left_semi",
    )


def build_shuffled_examples(df: DataFrame, seed: int = DEFAULT_SEED) -> Examples:
    """Build examples from task rows, assigning each a `position` in a stratified shuffle of its task."""
    return Examples(
        assign_random_positions(df, "row_id", seed, ["task"], ["label"]).drop(
            "group_rows"
        )
    )


def portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    """Load the portfolio of candidate model configurations."""
    return Portfolio.of_table(load_table(spark, data_dir, "portfolio"))


def load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored predictions with a 0/1 label and a score in [0, 1], without removing duplicates."""
    return load_table(spark, data_dir, "oof_scores").filter(
        col("label").isin(0, 1) & col("score").between(0, 1)
    )


def load_out_of_fold_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the predictions from `load_valid_scores`, deduplicated by `model` and `row_id`."""
    return deduplicate_by_key(
        load_valid_scores(spark, data_dir),
        ["model", "row_id"],
        ["dataset", "label", "score", *extra_columns],
    )


def trials(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load and deduplicate the completed trials that have a finite score."""
    return scored_trials(load_table(spark, data_dir, "trials"), *extra_columns)


def full_data_trials(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the subset of `trials` that ran on the full dataset."""
    return trials(spark, data_dir, *extra_columns).filter(col("fraction") == FULL_DATA)
