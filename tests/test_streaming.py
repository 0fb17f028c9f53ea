"""Tests for streaming job restarts with late, duplicate and out-of-order data."""

from datetime import datetime

import pytest
from foldwise.runtime import create_small_df
from foldwise.streaming.feeds import backfill, for_each_batch, read_file_stream, start
from foldwise.streaming.result_records import VERSION_SCHEMA, ResultRecords
from foldwise.streaming.study_leaderboard import TRIAL_SCHEMA, StudyLeaderboard
from foldwise.streaming.upserts import UpsertTable
from tests.support.frames import rows


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one Parquet file to the source directory and reads the directory as a stream."""

    def append_and_read_stream(records, schema):
        create_small_df(spark, records, schema).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "feed"))
        return read_file_stream(
            spark, str(tmp_path / "feed"), schema, files_per_batch=1
        )

    return append_and_read_stream


def test_newer_version_replaces_all_rows_and_stale_version_is_ignored(
    spark, tmp_path, deliver
):
    def merge_versions(*versions):
        records = ResultRecords(spark, str(tmp_path))
        records.consume(deliver(versions, VERSION_SCHEMA)).awaitTermination()
        return rows(records.read().select("file_path", "iteration", "header", "record"))

    initial_rows = merge_versions(
        ("a", day(2), "h\r\n1\r\n\r\n2\r"),
        ("b", day(2), "h\nx\n"),
        ("a", day(1), "h\n0"),
    )
    assert initial_rows == [("a", 1, "h", "1"), ("a", 2, "h", "2"), ("b", 1, "h", "x")]
    assert merge_versions(("a", day(3), "g\n3"), ("b", day(5), "h\n")) == [
        ("a", 1, "g", "3")
    ]
    assert merge_versions(("b", day(4), "h\nlate"), ("a", day(3), "g\n3")) == [
        ("a", 1, "g", "3")
    ]


def test_trials_are_counted_exactly_once_when_job_fails_after_write(
    spark, tmp_path, deliver
):
    def make_trial(trial_id, trial_no, state, score, dataset="d"):
        return (
            trial_id,
            dataset,
            "forest",
            "random",
            100,
            trial_no,
            state,
            score,
            day(trial_id),
        )

    class FailingLeaderboard(StudyLeaderboard):
        def _upsert(self, updates_df, batch_id):
            super()._upsert(updates_df, batch_id)
            raise RuntimeError("lost the connection")

    first_batch = [
        make_trial(5, 3, "COMPLETE", 0.9),
        make_trial(2, 2, "FAIL", None),
        make_trial(9, 0, "RUNNING", 1.0, "idle"),
    ]
    with pytest.raises(Exception, match="lost the connection"):
        FailingLeaderboard(spark, str(tmp_path)).consume(
            deliver(first_batch, TRIAL_SCHEMA)
        ).awaitTermination()
    leaderboard = StudyLeaderboard(spark, str(tmp_path))
    second_batch = [
        first_batch[0],
        make_trial(7, 1, "COMPLETE", 0.9),
        make_trial(1, 0, "COMPLETE", float("nan")),
    ]
    leaderboard.consume(deliver(second_batch, TRIAL_SCHEMA)).awaitTermination()
    assert [row[4:] for row in rows(leaderboard.read())] == [
        (4, 1, 2, 0.9, 7, day(7)),
        (1, 0, 0, None, None, day(9)),
    ]


def test_backfill_is_batched_and_idempotent(spark, tmp_path):
    batch_sizes = []
    for _ in range(2):
        stream = backfill(
            spark.range(10, numPartitions=1), str(tmp_path / "feed"), "id long"
        )
    start(
        for_each_batch(
            stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        str(tmp_path),
        False,
    ).awaitTermination()
    assert sorted(batch_sizes) == [2, 4, 4]


def test_upserts_ignore_replayed_batches_and_compact_into_snapshots(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), ["key"], schema, snapshot_every=2)
    assert rows(table.read()) == []
    batches = [
        (0, [("a", 1), ("a", 2), ("b", 1)]),
        (1, [("c", 1)]),
        (1, [("c", 99)]),
        (2, [("a", 3)]),
        (3, [("b", 4)]),
    ]
    for batch_id, batch in batches:
        table.replace(create_small_df(spark, batch, schema), batch_id)
    assert rows(table.read()) == [("a", 3), ("b", 4), ("c", 1)]
    input_dirs = {
        path.split("/")[-2].rpartition("-")[0] for path in table.read().inputFiles()
    }
    assert input_dirs == {"0000000002-snapshot", "0000000003-changes"}
