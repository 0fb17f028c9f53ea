"""Incrementally track the progress and best trial of each study as trials arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.columns import aliased
from foldwise.operators.experiments.trials import (
    RUN_ORDER,
    STUDY_KEY_COLUMNS,
    is_scored,
)
from foldwise.runtime import materialize
from foldwise.streaming.feeds import deduplicate_stream, for_each_batch, start
from foldwise.streaming.upserts import UpsertTable

_STUDY_SCHEMA = "dataset string, model string, method string, fraction int"
TRIAL_SCHEMA = f"trial_id bigint, {_STUDY_SCHEMA}, trial_no int, state string, score double, started_at timestamp_ntz"
LEADERBOARD_SCHEMA = (
    f"{_STUDY_SCHEMA}, n_trials bigint, n_failed bigint, n_scored bigint, "
    "best_score double, best_trial_id bigint, last_started_at timestamp_ntz"
)


def summarize_studies(trials: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming trials on `trial_id` and aggregate them to one row per study."""
    best_trial = F.min(
        when(is_scored(), struct((-col("score")).alias("loss"), *RUN_ORDER))
    )
    return (
        deduplicate_stream(trials, "trial_id")
        .groupBy(*STUDY_KEY_COLUMNS)
        .agg(
            *aliased(
                n_trials=count("*"),
                n_failed=count_if(col("state") == "FAIL"),
                n_scored=count_if(is_scored()),
                best_score=-best_trial.loss,
                best_trial_id=best_trial.trial_id,
                last_started_at=F.max("started_at"),
            )
        )
    )


class StudyLeaderboard:
    """Persists the output of `summarize_studies`, upserting only the studies changed by each micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._table = UpsertTable(
            spark, f"{base_dir}/standings", STUDY_KEY_COLUMNS, LEADERBOARD_SCHEMA
        )

    def consume(self, trials: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start updating the leaderboard from a stream of trials."""
        return start(
            for_each_batch(summarize_studies(trials), self._upsert),
            self._folder,
            follow,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch; otherwise Spark would not commit its state.
        self._table.replace(materialize(updates), batch_id)
