"""Parse hyperparameter search result files with differing headers into a single trials table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    desc,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    size,
    transform,
    when,
)

from foldwise.functions.columns import aliased
from foldwise.functions.delimited import csv_fields, record_problem, text_lines
from foldwise.functions.text import parse_decimal_comma, parse_duration
from foldwise.operators.relational.ordering import first_per_group
from foldwise.runtime import materialize
from foldwise.sources.text_files import after, bad_records, explode_records

# <dataset>_<model>_<method>.csv, where only the dataset may contain underscores.
FILE_NAME_PATTERN = r"(?:\A|/)([^/]+)_([^/_]+)_([^/_]+)\.csv\z"
FILE_NAME_TAGS = ("dataset", "model", "method")
# Column names the search tools use for score and fit time, in order of precedence.
SCORE_COLUMNS = ("mean_test_roc_auc", "value", "cv_roc_auc")
DURATION_HEADING = "duration"
SECONDS_HEADING = "mean_fit_time"


@dataclass(frozen=True)
class TrialLogs:
    """Parsed trials, plus the bad records and skipped files with their rejection reasons."""

    trials: DataFrame
    bad_records: DataFrame
    skipped_files: DataFrame


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the most recently written version of each `file_path`."""
    return first_per_group(files, ["file_path"], [desc("written_at")])


def extract_records(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with the file's `header`, a 1-based `record_no` and the `record`."""
    passthrough_cols = [name for name in files.columns if name != "body"]
    lines = files.withColumn("lines", text_lines("body"))
    return explode_records(
        lines.select(
            *passthrough_cols,
            *aliased(header=get("lines", 0), records=after(col("lines"), 1)),
        )
    )


def read_trial_logs(
    files: DataFrame, name_pattern: str = FILE_NAME_PATTERN
) -> TrialLogs:
    """Parse the latest version of each result file using its own header.

    The three capture groups in `name_pattern` tag each trial with its dataset, model and method. Score, fit
    time and state are normalized to the same columns for all tools. All other fields, including parameter
    columns, are stored in the `fields` map, keyed by column name.
    """
    has_valid_name = col("file_path").rlike(name_pattern)
    records = (
        extract_records(get_latest_versions(files.filter(has_valid_name)))
        .withColumns({"headings": csv_fields("header"), "values": csv_fields("record")})
        .withColumn("problem", record_problem("record", "values", size("headings")))
    )
    records = materialize(records.drop("header", "written_at"))

    tags = (
        regexp_extract("file_path", name_pattern, group).alias(tag)
        for group, tag in enumerate(FILE_NAME_TAGS, start=1)
    )
    duration = _get_field(DURATION_HEADING)
    seconds = parse_decimal_comma(_get_field(SECONDS_HEADING))
    trials = records.filter(col("problem").isNull()).select(
        "file_path",
        col("record_no").alias("iteration"),
        *tags,
        *aliased(
            score=parse_decimal_comma(coalesce(*map(_get_field, SCORE_COLUMNS))),
            fit_time=when(duration.isNull(), seconds).otherwise(
                parse_duration(duration)
            ),
            state=nullif(coalesce(_get_field("state"), lit("COMPLETE")), lit("")),
            fields=_get_extra_fields(),
        ),
    )
    skipped = (
        files.filter(~has_valid_name)
        .select("file_path", lit("file_name").alias("problem"))
        .distinct()
    )
    return TrialLogs(trials, bad_records(records), skipped)


def _get_field(heading: Column | str) -> Column:
    """Return the record's value for the column named `heading`, or null if the file has no such column."""
    return get("values", (array_position("headings", heading) - 1).cast("int"))


def _get_extra_fields() -> Column:
    standard_headings = lit(
        [*SCORE_COLUMNS, DURATION_HEADING, SECONDS_HEADING, "state"]
    )
    extra_headings = array_except("headings", standard_headings)
    return map_from_arrays(
        extra_headings, transform(extra_headings, lambda heading: _get_field(heading))
    )
