"""Compare the file readers against line-by-line reference parsers built on Python's standard library."""

import csv
import io
import json
import math
import re

import pandas as pd
import pyarrow as pa

from foldwise.functions.missing import NULL_STRINGS
from foldwise.plans.files import ingestion
from tests.support.frames import assert_same_rows, job

csv.field_size_limit(10**7)


def number(text: str) -> float | None:
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def mean(values) -> float | None:
    return sum(values) / len(values) if values else None


def get_files_by_suffix(tables, suffix: str) -> dict[str, str]:
    files = tables.read("input_files")
    return {
        path: body
        for path, body in zip(files.file_path, files.body)
        if path.endswith(suffix)
    }


def assert_rows(actual: pa.Table, expected: list[tuple]) -> None:
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def parse_csv(text: str) -> list[list[str] | None]:
    """Parse the non-empty CSV records. The last is None if an unclosed quote consumes the appended sentinel."""
    *records, last = csv.reader(io.StringIO(text + "\nEND", newline=""))
    return [record for record in records if record] + (
        [] if last == ["END"] else [None]
    )


def infer_csv_type(values: list[str]) -> str:
    type_checks = {
        "empty": lambda value: False,
        "long": lambda value: re.fullmatch(r"[+-]?[0-9]+", value)
        and -(2**63) <= int(value) < 2**63,
        "double": lambda value: number(value) is not None,
        "boolean": lambda value: value.lower() in ("true", "false"),
    }
    return next(
        (name for name, check in type_checks.items() if all(map(check, values))),
        "string",
    )


@job(ingestion.read_csv_files)
def test_csv_column_names_types_and_counts_match_reference(
    arrow_result, tables, written
):
    expected, n_fields, n_bad = [], 0, 0
    for path, body in get_files_by_suffix(tables, ".csv").items():
        header, *records = parse_csv(body) or [[]]
        valid_records, names = [
            record for record in records if record and len(record) == len(header)
        ], []
        n_fields = n_fields + len(valid_records) * len(header)
        n_bad = n_bad + len(records) - len(valid_records)
        for position, heading in enumerate(header):
            stem = (
                re.sub(r"<=|>=|[<>\[\]]", "_", heading)
                if heading.strip()
                else f"col_{position}"
            )
            names.append(
                next(
                    name
                    for name in [stem, *(f"{stem}_{n}" for n in range(1, 99))]
                    if name not in names
                )
            )
            values = [
                record[position]
                for record in valid_records
                if record[position] not in ("", *NULL_STRINGS)
            ]
            dtype = infer_csv_type(values)
            average = (
                mean(list(map(float, values))) if dtype in ("long", "double") else None
            )
            counts = (
                len(values),
                len(valid_records) - len(values),
                len(records) - len(valid_records),
            )
            expected.append((path, position, names[-1], dtype, *counts, average))
    assert_rows(arrow_result, expected)
    assert len(pd.read_parquet(written / "values")) == n_fields
    assert len(pd.read_parquet(written / "bad_records")) == n_bad


def arff_values(text: str) -> list[str]:
    values, in_quotes = [""], False
    for character in text:
        if character == "'" and (in_quotes or not values[-1].strip()):
            in_quotes = not in_quotes
        if character == "," and not in_quotes:
            values.append("")
        else:
            values[-1] += character
    return [value.strip() for value in values]


def unquote(text: str) -> str:
    return text[1:-1] if len(text) > 1 and text[0] == text[-1] == "'" else text


def make_arff_parser(declared_type: str):
    """Return an attribute's type and a field parser that returns None for invalid values."""
    if declared_type.lower() in ("real", "integer", "numeric"):
        return "numeric", number
    if declared_type.startswith("{"):
        return (
            "nominal",
            {
                unquote(value): unquote(value)
                for value in arff_values(declared_type[1:-1])
            }.get,
        )
    return "string", str


@job(ingestion.read_arff_files)
def test_arff_records_are_validated_against_declared_attributes(
    arrow_result, tables, written
):
    expected, n_bad = [], 0
    for path, body in get_files_by_suffix(tables, ".arff").items():
        lines = [
            line for line in map(str.strip, body.split("\n")) if line and line[0] != "%"
        ]
        data_start = next(
            (i for i, line in enumerate(lines) if line.lower() == "@data"), len(lines)
        )
        declarations = [
            re.match(r"(?i)@attribute\s+('[^']*'|\S+)\s*(.*)", line)
            for line in lines[:data_start]
        ]
        attributes = [
            (unquote(match[1]), *make_arff_parser(match[2]))
            for match in declarations
            if match
        ]
        records = list(map(arff_values, lines[data_start + 1 :]))
        valid_records = [
            record
            for record in records
            if len(record) == len(attributes)
            and all(
                field == "?" or parse(unquote(field)) is not None
                for field, (*_, parse) in zip(record, attributes)
            )
        ]
        n_bad += len(records) - len(valid_records)
        for position, (name, dtype, parse) in enumerate(attributes):
            values = [
                parse(unquote(record[position]))
                for record in valid_records
                if record[position] != "?"
            ]
            counts = (
                len(values),
                len(valid_records) - len(values),
                len(set(values)),
                len(records) - len(valid_records),
            )
            expected.append(
                (
                    path,
                    position,
                    name,
                    dtype,
                    *counts,
                    mean(values) if dtype == "numeric" else None,
                )
            )
    assert_rows(arrow_result, expected)
    assert len(pd.read_parquet(written / "bad_records")) == n_bad


def parse_portfolio_rows(path: str, body: str) -> list[tuple]:
    try:
        document = json.loads(body, object_pairs_hook=tuple)
    except ValueError:
        document = None
    if isinstance(document, tuple) and isinstance(dict(document).get("models"), list):
        document = dict(document)["models"]
    if not isinstance(document, (list, tuple)):
        return [(path, 0, None, None, None, "bad_file")]

    def first_non_empty_str(*candidates):
        return next(
            (value for value in candidates if isinstance(value, str) and value), None
        )

    rows = []
    for position, item in enumerate(document, start=1):
        key, entry = item if isinstance(document, tuple) else (None, item)
        fields = dict(entry) if isinstance(entry, tuple) else {}
        name = (
            first_non_empty_str(fields.get("name"), fields.get("model_name"))
            if key is None
            else first_non_empty_str(key)
        )
        model_class = first_non_empty_str(fields.get("class"), fields.get("type"))
        errors = {
            "not_object": not isinstance(entry, tuple),
            "no_name": name is None,
            "no_class": model_class is None,
            "repeated_name": name in [row[2] for row in rows],
            "over_limit": position > 50,
        }
        n_params = (
            len(fields["params"]) if isinstance(fields.get("params"), tuple) else 0
        )
        rows.append(
            (
                path,
                position,
                name,
                model_class,
                n_params,
                next(filter(errors.get, errors), "ok"),
            )
        )
    return rows


@job(ingestion.read_portfolio_files)
def test_portfolio_entries_are_parsed_from_all_three_json_layouts(
    arrow_result, tables, written
):
    files = get_files_by_suffix(tables, ".json").items()
    assert_rows(
        arrow_result,
        [row for path, body in files for row in parse_portfolio_rows(path, body)],
    )
    valid_entries = pd.read_parquet(written / "entries").query(
        "status == 'ok' and n_params > 0"
    )
    assert (valid_entries.params.map(len) == valid_entries.n_params).all()


def parse_trial_row(fields: dict[str, str]) -> tuple:
    score = next(
        (
            fields[name]
            for name in ("mean_test_roc_auc", "value", "cv_roc_auc")
            if name in fields
        ),
        "",
    )
    if "duration" in fields:
        is_valid_duration = re.fullmatch(
            r"\d+ days \d\d:\d\d:\d\d(\.\d+)?", fields["duration"]
        )
        seconds = (
            pd.Timedelta(fields["duration"]).total_seconds()
            if is_valid_duration
            else None
        )
    else:
        seconds = number(fields.get("mean_fit_time", ""))
    return (
        number(score.replace(",", ".")),
        seconds,
        fields.get("state", "COMPLETE") or None,
    )


@job(ingestion.ingest_result_files)
def test_result_files_are_ingested_into_single_trials_table(
    arrow_result, tables, written
):
    latest = (
        tables.read("result_files")
        .sort_values("written_at")
        .groupby("file_path")
        .body.last()
    )
    expected, skipped = [], []
    for path, body in latest.items():
        tags = path.rpartition("/")[2].removesuffix(".csv").rsplit("_", 2)
        if not path.endswith(".csv") or len(tags) < 3 or not all(tags):
            skipped.append(path)
            continue
        header, *records = (parse_csv(line)[0] for line in body.splitlines() if line)
        for iteration, record in enumerate(records, start=1):
            if record and len(record) == len(header):
                expected.append(
                    (
                        path,
                        iteration,
                        *tags,
                        *parse_trial_row(dict(zip(header, record))),
                    )
                )
    assert_rows(arrow_result, expected)
    assert sorted(pd.read_parquet(written / "skipped_files").file_path) == skipped
    bayes_trials = pd.read_parquet(written / "trials" / "method=bayes")
    assert all(
        any(name.startswith("param") for name, _ in fields)
        for fields in bayes_trials.fields
    )
