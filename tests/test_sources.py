"""Tests for writing and reading tables, files and models. All test data is synthetic."""

import csv
import json
import math
import shutil
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit
from foldwise.plans.files import ingestion
from foldwise.runtime import create_small_df
from foldwise.sources.outputs import JobOutput
from foldwise.sources.portfolio_files import parse_portfolio_entries
from foldwise.sources.tables import FILE_FORMATS
from tests.support.frames import assert_same_rows, rows
from tests.support.made_up_files import ARFF_FILES, CSV_FILES

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    '"',
    '""',
    '\\"',
    "\\",
    "a,b",
    " pad ",
    "x\ny",
    "x\r\ny",
    "\r",
    "#",
    "\\N",
]
EDGE_CASE_TEXTS += [
    "\n\n",
    "tab\t",
    "\N{ZERO WIDTH NO-BREAK SPACE}żółw\N{LINE SEPARATOR}🙂",
    'a\0"b',
    "long," * 30_000,
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_values_after_overwrite(spark, tmp_path, file_format):
    numbers = [math.nan, math.inf, -math.inf, None, 0.1 + 0.2, 5e-324, 1e300]
    timestamps = [
        datetime(2024, 3, 31, 2, 30, 0, 123_456),
        None,
        datetime(1899, 12, 31),
    ]
    records = [
        (
            text,
            n,
            [None, 6][n % 2],
            numbers[n % 7],
            timestamps[n % 3],
            [None, True, False][n % 3],
            text,
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "first string, id long, term int, x double, at timestamp_ntz, flag boolean, last string"
    df = create_small_df(spark, records, schema)
    output = JobOutput(spark, str(tmp_path), "export")
    output.table(df.withColumn("term", lit(99)), "table", file_format, ["term"])
    assert_same_rows(
        output.table(df, "table", file_format, ["term"]).toArrow(), df.toArrow()
    )
    assert_same_rows(
        output.read("table", file_format, df.schema).toArrow(), df.toArrow()
    )


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    output.table(spark.range(2), "ids")
    with pytest.raises(Exception, match="out of luck"):
        output.table(
            spark.range(3).filter("assert_true(id < 2, 'out of luck') IS NULL"), "ids"
        )
    assert output.read("ids").count() == 2
    output.table(spark.range(4), "ids")
    assert (
        output.read("ids").count()
        == spark.read.parquet(output.path("ids")).count()
        == 4
    )
    assert spark.read.parquet(output.path("_earlier/ids/*")).count() == 2


def test_portfolio_parser_handles_double_overflow(spark):
    body = '[{"name": "Infinity", "class": "logistic", "params": {"C": 1e999, "tol": -1e999}}]'
    entries_df = parse_portfolio_entries(
        create_small_df(spark, [("p.json", body)], "file_path string, body string")
    )
    assert rows(entries_df.select("name", "model_class", "n_params", "status")) == [
        ("Infinity", "logistic", 2, "ok")
    ]


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir, second_dir = (JobOutput(spark, None, "job").folder for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "deep" / "odd.csv").write_bytes(
        CSV_FILES["odd.csv"].encode("utf-8-sig")
    )
    (tmp_path / "in" / "odd.arff").write_bytes(ARFF_FILES["odd.arff"].encode())
    return str(tmp_path / "in")


def test_csv_ingestion_writes_typed_values_and_bad_records(spark, tmp_path, folder):
    ingestion.read_csv_files(spark, "", str(tmp_path / "out"), folder)
    values_df = (
        JobOutput(spark, str(tmp_path / "out"))
        .read("values")
        .filter("record_no = 1 AND position IN (0, 1, 3, 6)")
    )
    assert [row[3:] for row in rows(values_df)] == [
        ("col_0", 1, None, None, None),
        ("a_3", None, 2.5, None, None),
        ("load, peak", None, None, None, "two\nlines"),
        ("flag", None, None, True, None),
    ]
    bad_records_df = JobOutput(spark, str(tmp_path / "out")).read("bad_records")
    assert rows(bad_records_df.select("record_no", "problem")) == [
        (4, "field_count"),
        (5, "unclosed_quote"),
    ]


def test_quoted_question_mark_in_arff_is_not_null(spark, tmp_path, folder):
    ingestion.read_arff_files(spark, "", str(tmp_path / "out"), folder)
    values_df = (
        JobOutput(spark, str(tmp_path / "out")).read("values").filter("position = 1")
    )
    assert [row[-1] for row in rows(values_df)] == [
        "wet, cold",
        "?",
        None,
        "rail/road",
        "<5",
    ]
