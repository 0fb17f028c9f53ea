"""Parse portfolio files, which list model configurations in one of three JSON layouts.

A file contains an array of entries, an object whose `models` field is such an array, or an object mapping
names to entries.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from foldwise.functions.columns import aliased

MAX_PORTFOLIO_ENTRIES = 50


def parse_portfolio_entries(files_df: DataFrame) -> DataFrame:
    """Parse the `.json` files in a DataFrame of `file_path` and `body` into one row per entry.

    Returns a 1-based `position`, `name`, `model_class`, `params` (a map from parameter name to JSON string),
    `n_params` and a `status`: not_object, no_name, no_class, repeated_name, over_limit or ok.
    A malformed file produces one row with position 0 and status bad_file.
    """
    parse_udf = arrow_udf(_parse_files, "array<struct<key: string, entry: string>>")
    raw_entries_df = (
        files_df.filter(col("file_path").endswith(".json"))
        .select("file_path", parse_udf("body").alias("entries"))
        .select(
            "file_path",
            isnull("entries").alias("is_bad_file"),
            posexplode_outer("entries"),
        )
        .filter(col("is_bad_file") | col("pos").isNotNull())
        .withColumn("entry", try_parse_json("col.entry"))
    )
    key = col("col.key")
    declared_name = coalesce(_get_string_field("name"), _get_string_field("model_name"))
    params = try_variant_get("entry", "$.params", "map<string, variant>")
    entries_df = raw_entries_df.select(
        "file_path",
        "is_bad_file",
        *aliased(
            position=coalesce(col("pos") + 1, lit(0)),
            is_object=col("col.entry").startswith("{"),
            name=when(key.isNull(), declared_name).when(key != "", key),
            model_class=coalesce(_get_string_field("class"), _get_string_field("type")),
            params=transform_values(params, lambda _, value: to_json(value)),
        ),
    )
    first_position = F.min("position").over(Window.partitionBy("file_path", "name"))
    status = (
        when(col("is_bad_file"), "bad_file")
        .when(~col("is_object"), "not_object")
        .when(col("name").isNull(), "no_name")
        .when(col("model_class").isNull(), "no_class")
        .when(col("position") > first_position, "repeated_name")
        .when(col("position") > MAX_PORTFOLIO_ENTRIES, "over_limit")
        .otherwise("ok")
    )
    n_params = when(col("params").isNotNull(), size("params")).when(
        ~col("is_bad_file"), 0
    )
    return entries_df.select(
        "file_path",
        "position",
        "name",
        "model_class",
        *aliased(n_params=n_params, status=status),
        "params",
    )


def _get_string_field(name: str) -> Column:
    """Return the named field of the entry if it is a non-empty JSON string, otherwise null."""
    field = try_variant_get("entry", f"$.{name}", "variant")
    text = field.cast("string")
    return when((schema_of_variant(field) == "STRING") & (text != ""), text)


class _JsonObject(dict):
    """A JSON object that preserves its key-value pairs in source order, including duplicate keys."""

    def __init__(self, members: list[tuple[str, object]]):
        super().__init__(members)
        self.members = members


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON.")


def _to_json(entry: object) -> str:
    """Serialize an entry to JSON, replacing the invalid `Infinity` that Python emits on double overflow."""
    return re.sub(
        r'("(?:[^"\\]|\\.)*")|Infinity',
        lambda match: match[1] or "1e999",
        json.dumps(entry),
    )


def _parse_files(bodies: pa.Array) -> pa.Array:
    entries_type = pa.list_(pa.struct({"key": pa.string(), "entry": pa.string()}))
    return pa.array(
        [_parse_ordered_entries(body.as_py()) for body in bodies], entries_type
    )


def _parse_ordered_entries(body: str) -> list[dict] | None:
    """Return a file's entries in source order, or None if the file is malformed.

    Spark's JSON functions sort object keys and accept trailing text after the document, so this
    step uses Python's strict decoder instead.
    """
    try:
        document = json.loads(
            body, object_pairs_hook=_JsonObject, parse_constant=_reject_constant
        )
    except (ValueError, RecursionError):
        return None
    if isinstance(document, dict) and isinstance(document.get("models"), list):
        document = document["models"]
    if isinstance(document, list):
        return [{"key": None, "entry": _to_json(entry)} for entry in document]
    if isinstance(document, dict):
        return [
            {"key": key, "entry": _to_json(entry)} for key, entry in document.members
        ]
    return None
