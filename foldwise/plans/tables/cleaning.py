"""Jobs that clean raw data for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise.functions.columns import aliased
from foldwise.functions.missing import finite
from foldwise.operators.features.anomalies import (
    fit_isolation_forest,
    flag_most_anomalous,
)
from foldwise.operators.tables import cleaning, roles
from foldwise.operators.tables.labels import match_labels
from foldwise.plans import inputs
from foldwise.plans.inputs import DEFAULTED_LABEL_MAPPING, FEATURES, NUMERIC_FEATURES
from foldwise.runtime import materialize, repartition_if_needed
from foldwise.sources.outputs import JobOutput
from foldwise.sources.tables import load_table


def clean_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize missing values, keep labelled loans with at least 70% of features present, and clip numeric values.

    Writes the cleaned table and the mapping from numeric labels to class names.
    """
    normalized = cleaning.normalize_missing(
        inputs.load_labelled_loans(spark, data_dir),
        FEATURES,
        inputs.MISSING_VALUE_SENTINELS,
    )
    cleaned = cleaning.clip_values(
        cleaning.drop_incomplete(normalized, FEATURES, "label"), NUMERIC_FEATURES
    )
    output = JobOutput(spark, output_dir, "clean_training_table")
    output.document(
        dict(enumerate(DEFAULTED_LABEL_MAPPING.classes)), "label_mapping.json"
    )
    return output.table(cleaned.select("row_id", *FEATURES, "label"), "training_table")


def drop_useless_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop constant, mostly missing, identifier-like and free-text columns from the loans."""
    return roles.drop_useless_columns(
        inputs.load_loans(spark, data_dir), keep=inputs.ID_AND_TARGETS
    )


def attach_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join new loans to their reported outcomes, flagging unlabelled, conflicting and unknown records.

    Writes the validly labelled rows with all features, and quarantines the rest with their status.
    """
    outcomes = load_table(spark, data_dir, "loan_outcomes")
    matched = materialize(
        match_labels(
            inputs.new_loans(spark, data_dir),
            outcomes,
            "row_id",
            DEFAULTED_LABEL_MAPPING,
        )
    )
    is_ok = col("status") == "ok"
    JobOutput(spark, output_dir, "attach_labels").tables(
        labelled=matched.filter(is_ok).drop("status"),
        set_aside=matched.filter(~is_ok).drop("label"),
    )
    return matched.select("row_id", "status", "label", "n_reports", "age", "purpose")


def filter_iqr_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag income outliers using IQR bounds; write the retained loans and the row count per `verdict`."""
    loans = inputs.load_loans(spark, data_dir)
    bounds = cleaning.fit_outlier_bounds(loans, "income")
    flagged = loans.select(
        "row_id",
        *aliased(
            income=finite("income"),
            verdict=bounds.verdict(),
            lower_bound=lit(bounds.lower).cast("double"),
            upper_bound=lit(bounds.upper).cast("double"),
        ),
    )
    output = JobOutput(spark, output_dir, "filter_iqr_outliers")
    output.tables(
        kept=bounds.transform(loans), counts=flagged.groupBy("verdict").count()
    )
    return flagged


def filter_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every loan with an isolation forest and flag the most anomalous 2%; write the remaining loans."""
    loans = inputs.load_loans(spark, data_dir)
    scores = fit_isolation_forest(loans, "row_id", NUMERIC_FEATURES).anomaly_scores(
        repartition_if_needed(loans, "row_id"), "row_id"
    )
    output = JobOutput(spark, output_dir, "filter_anomalies")
    flagged = output.table(flag_most_anomalous(scores, "row_id"), "scores")
    output.table(
        loans.join(flagged.filter("removed"), "row_id", "left_anti"), "remaining"
    )
    return flagged
