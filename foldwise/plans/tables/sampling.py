"""Jobs that assign cross-validation folds, subsamples and sample weights for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.operators.tables import sampling
from foldwise.operators.tables.sampling import DEFAULT_SEED, SAMPLE_PERCENTS
from foldwise.plans import inputs
from foldwise.sources.tables import load_table


def assign_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign plain and stratified cross-validation folds to labelled loans. Larger inputs use more folds."""
    labels_df = inputs.load_labelled_loans(spark, data_dir).select("row_id", "label")
    n_folds = sampling.automatic_fold_count(labels_df.count())
    plain_folds_df = sampling.with_folds(
        labels_df, "row_id", n_folds, seed=seed, name="plain_fold"
    )
    folds_df = sampling.with_folds(
        plain_folds_df, "row_id", n_folds, ["label"], seed, "stratified_fold"
    )
    return folds_df.select(
        "row_id",
        "label",
        lit(n_folds).alias("n_folds"),
        "plain_fold",
        "stratified_fold",
    )


def stratified_subsample(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_rows: int | None = None,
) -> DataFrame:
    """Draw nested stratified samples of each dataset, tagging each row with the smallest sample that contains it.

    If `max_rows` is set, draw a single sample of that many rows per dataset instead.
    """
    labels_df = (
        load_table(spark, data_dir, "task_rows")
        .select("row_id", "dataset", "label")
        .dropna(subset="label")
    )
    if max_rows is not None:
        return sampling.sample_rows(
            labels_df, "row_id", max_rows, ["dataset"], ["label"], seed
        )
    return sampling.nested_samples(
        labels_df, "row_id", SAMPLE_PERCENTS, ["dataset", "label"], seed
    )


def training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a class-balancing weight and a fairness weight that offsets bias by sex for each labelled loan."""
    weighted_df = sampling.with_class_weights(
        inputs.load_labelled_loans(spark, data_dir)
    )
    return sampling.with_fairness_weights(weighted_df, "sex").select(
        "row_id", "class_weight", "fair_weight"
    )
