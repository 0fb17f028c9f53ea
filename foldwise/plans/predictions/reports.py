"""Performance, calibration and fairness reports for each model's stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.metrics import predicted_class
from foldwise.operators.evaluation import reports
from foldwise.operators.evaluation.ranking import approximate_auc
from foldwise.operators.relational.reshape import deduplicate_by_key
from foldwise.plans import inputs
from foldwise.sources.tables import load_table

MODEL_KEY = ["dataset", "model"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    predictions = inputs.load_out_of_fold_scores(spark, data_dir).withColumn(
        "prediction", predicted_class()
    )
    return reports.confusion_matrix(predictions, MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each model."""
    return reports.class_report(confusion_matrix(spark, data_dir), MODEL_KEY)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each dataset's models by balanced accuracy and report exact AUC, log loss and Brier score."""
    leaderboard = reports.leaderboard(
        inputs.load_out_of_fold_scores(spark, data_dir), ["dataset"]
    )
    return leaderboard.select(
        *MODEL_KEY,
        "n_rows",
        "balanced_accuracy",
        "auc",
        "log_loss",
        "balanced_log_loss",
        "brier",
        "position"
    )


def fold_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC for each model and fold, using sketches to avoid sorting the predictions."""
    return approximate_auc(
        inputs.load_out_of_fold_scores(spark, data_dir, "fold"), [*MODEL_KEY, "fold"]
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search two candidate grids for the decision threshold that maximizes each model's balanced accuracy."""
    return reports.best_thresholds(
        inputs.load_out_of_fold_scores(spark, data_dir), MODEL_KEY
    )


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's demographic parity by comparing selection rates across cohorts. Labels are not used."""
    valid_scores = load_table(spark, data_dir, "oof_scores").filter(
        col("score").between(0, 1)
    )
    predictions = deduplicate_by_key(
        valid_scores, ["model", "row_id"], ["dataset", "cohort", "score"]
    )
    return reports.demographic_parity(predictions, MODEL_KEY, "cohort")
