"""Data profiling jobs for raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, lit, size

from foldwise.operators.features.landmarks import landmark_profile
from foldwise.operators.relational.joins import join_lookup
from foldwise.operators.tables import profiling, roles
from foldwise.plans import inputs
from foldwise.plans.inputs import CATEGORY_FEATURES, NUMERIC_FEATURES
from foldwise.sources.tables import load_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing, distinct and mode counts for each loan feature, plus exact statistics for numeric ones."""
    return profiling.column_profile(
        inputs.load_loans(spark, data_dir), NUMERIC_FEATURES, CATEGORY_FEATURES
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the benchmark metrics per dataset in a single scan, with approximate distinct counts and quartiles."""
    results_df = load_table(spark, data_dir, "bench_results")
    return profiling.approximate_profile(
        results_df, ["dataset_id"], ["acc", "auc", "fit_time"]
    )


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify loan columns as date, binary, ordinal, nominal or numeric, and flag unusable ones with a reason."""
    return roles.infer_roles(
        inputs.load_loans(spark, data_dir), inputs.ID_AND_TARGETS
    ).drop("kind")


def detect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which string columns of the loans contain dates, and infer their formats."""
    return roles.detect_date_formats(inputs.load_loans(spark, data_dir))


def gini_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Gini score for ranking defaults as a raw value, bin, code, frequency or missing flag."""
    return roles.encoding_ginis(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_FEATURES, CATEGORY_FEATURES
    )


def refine_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a treatment for each feature and return it with the supporting Gini scores and counts."""
    return roles.choose_treatments(
        inputs.load_labelled_loans(spark, data_dir), NUMERIC_FEATURES, CATEGORY_FEATURES
    )


def target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per category and a chi-square test for each low-cardinality column."""
    candidate_cols = ["term_months", "dependents", "has_phone", *CATEGORY_FEATURES]
    association_df = profiling.label_association(
        inputs.load_labelled_loans(spark, data_dir), candidate_cols
    )
    return association_df.withColumnRenamed("positive_share", "yes_share")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, class proportions, imbalance and entropy for each dataset."""
    return profiling.class_shares(
        load_table(spark, data_dir, "task_rows"), ["dataset"], "label"
    )


def dataset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, missing values, skewness and class balance of each dataset in the collection."""
    return profiling.dataset_profile(
        load_table(spark, data_dir, "task_rows"), ["dataset"]
    )


def landmark_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's difficulty from three baseline models, mutual information and intrinsic dimension."""
    task_df = inputs.task_rows(spark, data_dir)
    # A dataset's width is the length of its longest feature array, including unlabelled rows.
    widths_df = task_df.groupBy("task").agg(F.max(size("features")).alias("width"))
    padding = array_repeat(lit(None).cast("double"), col("width") - size("features"))
    padded_df = join_lookup(
        inputs.filter_trainable_rows(task_df), widths_df, ["task"]
    ).withColumn("features", concat("features", padding))
    return landmark_profile(
        inputs.build_shuffled_examples(padded_df.drop("width"))
    ).withColumnRenamed("task", "dataset")
