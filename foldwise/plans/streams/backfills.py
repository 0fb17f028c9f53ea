"""Backfill historical data through the streaming jobs. A stopped job resumes if rerun with the same `output_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from foldwise.operators.learning.configs import Config
from foldwise.operators.search.predictor import SingleModel
from foldwise.plans import inputs
from foldwise.sources.outputs import JobOutput
from foldwise.sources.tables import load_table
from foldwise.streaming.feeds import backfill
from foldwise.streaming.result_records import VERSION_SCHEMA, ResultRecords
from foldwise.streaming.scoring import StreamScorer
from foldwise.streaming.study_leaderboard import TRIAL_SCHEMA, StudyLeaderboard

ARRIVING_LOAN_SCHEMA = (
    "row_id bigint, received_at timestamp_ntz, age int, term_months int, dependents int, bureau_score int, "
    "income double, amount double, amount_gross double, debt_ratio double, on_time_pct double, balance double"
)


def stream_merge_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge result file versions in micro-batches and return the records from each file's latest version."""
    output = JobOutput(spark, output_dir, "stream_merge_result_files")
    records = ResultRecords(spark, output.folder)
    version_stream = backfill(
        load_table(spark, data_dir, "result_files"), output.path("feed"), VERSION_SCHEMA
    )
    records.consume(version_stream).awaitTermination()
    return records.read()


def stream_study_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the trial log in micro-batches and return each study's progress and best trial."""
    output = JobOutput(spark, output_dir, "stream_study_leaderboard")
    leaderboard = StudyLeaderboard(spark, output.folder)
    trial_stream = backfill(
        load_table(spark, data_dir, "trials"), output.path("feed"), TRIAL_SCHEMA
    )
    leaderboard.consume(trial_stream).awaitTermination()
    return leaderboard.read()


def stream_score_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression once, score the stream of incoming loans, and return all predictions."""

    def fit_model() -> SingleModel:
        model = SingleModel(Config("logistic", "logistic"))
        return model.fit(
            inputs.load_loans(spark, data_dir),
            inputs.DEFAULTED_LABEL_MAPPING,
            inputs.NUMERIC_FEATURES,
        )

    output = JobOutput(spark, output_dir, "stream_score_loans")
    scorer = StreamScorer(spark, output.folder, fit_model)
    loan_stream = backfill(
        load_table(spark, data_dir, "new_loans"),
        output.path("feed"),
        ARRIVING_LOAN_SCHEMA,
    )
    scorer.consume(
        loan_stream.withColumn("received_on", to_date("received_at")), ["received_on"]
    ).awaitTermination()
    return scorer.read()
