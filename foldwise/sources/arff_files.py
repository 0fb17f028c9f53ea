"""Parse ARFF files and validate each against its declared attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    btrim,
    col,
    concat,
    count_if,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from foldwise.functions.columns import aliased
from foldwise.functions.text import parse_decimal
from foldwise.runtime import materialize, together
from foldwise.sources.text_files import (
    after,
    bad_records,
    explode_records,
    with_bad_record_count,
)

COLUMN_KEY = ["file_path", "position"]
MISSING_VALUE_MARKER = "?"

_WHITESPACE = " \t\r"
_ATTRIBUTE_PATTERN = r"(?is)\A@attribute[ \t]++('[^']*+'|[^ \t]++)[ \t]*+(.*+)"
_NUMERIC_TYPE_PATTERN = r"(?i)\A(?:real|integer|numeric)\z"
_NOMINAL_TYPE_PATTERN = r"(?s)\A\{(.*)\}\z"
_VALUE_AFTER_COMMA_PATTERN = r",((?:[ \t]*+'[^']*+')?+[^,]*+)"


class ArffFiles:
    """Reader for the `.arff` files in a DataFrame of `file_path` and `body`. Parses them into typed records once."""

    def __init__(self, files_df: DataFrame):
        sections_df = _split_sections(
            files_df.filter(col("file_path").endswith(".arff"))
        )
        attributes_df = sections_df.select(
            "file_path", posexplode_outer("attributes").alias("position", "declared")
        )
        self._attributes, self._records = together(
            files_df.sparkSession,
            lambda: materialize(
                attributes_df.dropna(subset="position").select(
                    *COLUMN_KEY, "declared.*"
                )
            ),
            lambda: materialize(_validate_records(explode_records(sections_df))),
        )

    def bad_records(self) -> DataFrame:
        """Return records with the wrong field count, an unparseable number or an undeclared nominal value."""
        return bad_records(self._records)

    def typed_values(self) -> DataFrame:
        """Return one row per field of each valid record, as `number_value` or `text_value` (both null if missing)."""
        cells_df = self._records.filter(col("problem").isNull()).select(
            "file_path", "record_no", posexplode("cells").alias("position", "cell")
        )
        return cells_df.select(
            "file_path", "record_no", "position", "cell.number_value", "cell.text_value"
        )

    def columns(self) -> DataFrame:
        """Return one row per file and attribute with its name, type, and counts and mean over the valid records."""
        value_counts = (
            self.typed_values()
            .groupBy(*COLUMN_KEY, "number_value", "text_value")
            .count()
        )
        is_present = col("number_value").isNotNull() | col("text_value").isNotNull()
        n_values = F.sum(when(is_present, col("count")))
        agg_exprs = aliased(
            n_values=n_values,
            n_missing=F.sum(when(~is_present, col("count"))),
            n_distinct=count_if(is_present),
            mean=F.sum(col("number_value") * col("count")) / n_values,
        )
        stats_df = self._attributes.join(
            value_counts.groupBy(COLUMN_KEY).agg(*agg_exprs), COLUMN_KEY, "left"
        )
        count_cols = ["n_values", "n_missing", "n_distinct"]
        return (
            with_bad_record_count(stats_df, self._records)
            .fillna(0, count_cols)
            .select(
                *COLUMN_KEY, "column_name", "data_type", *count_cols, "n_bad", "mean"
            )
        )


def _split_sections(files_df: DataFrame) -> DataFrame:
    """Split each file into its declared `attributes` and the `records` that follow the `@data` line."""
    trimmed_lines = transform(split("body", "\n"), _trim)
    lines = col("lines")
    data_line = array_position(
        transform(lines, lambda line: line.rlike(r"(?i)\A@data(?:\s|\z)")), True
    )
    header = F.slice(lines, 1, col("n_header"))
    declarations = F.filter(header, lambda line: line.rlike(_ATTRIBUTE_PATTERN))
    return (
        files_df.withColumn(
            "lines",
            F.filter(trimmed_lines, lambda line: (line != "") & ~line.startswith("%")),
        )
        .withColumn("data_line", data_line.cast("int"))
        .withColumn(
            "n_header",
            when(col("data_line") > 0, col("data_line")).otherwise(size(lines)),
        )
        .select(
            "file_path",
            transform(declarations, _parse_attribute).alias("attributes"),
            after(lines, col("n_header")).alias("records"),
        )
    )


def _parse_attribute(line: Column) -> Column:
    declared_type = regexp_extract(line, _ATTRIBUTE_PATTERN, 2)
    is_nominal = declared_type.rlike(_NOMINAL_TYPE_PATTERN)
    data_type = when(declared_type.rlike(_NUMERIC_TYPE_PATTERN), "numeric").when(
        is_nominal, "nominal"
    )
    allowed_values = transform(
        _split_values(regexp_extract(declared_type, _NOMINAL_TYPE_PATTERN, 1)), _unquote
    )
    return struct(
        *aliased(
            column_name=_unquote(regexp_extract(line, _ATTRIBUTE_PATTERN, 1)),
            data_type=data_type.otherwise("string"),
            allowed=when(is_nominal, allowed_values),
        )
    )


def _validate_records(records_df: DataFrame) -> DataFrame:
    error_code = when(size("fields") != size("attributes"), "field_count").when(
        array_contains(col("cells.is_valid"), False), "invalid_value"
    )
    return (
        records_df.withColumn("fields", _split_values(col("record")))
        .withColumn("cells", zip_with("fields", "attributes", _parse_cell))
        .withColumn("problem", error_code)
        .withColumn("record", when(col("problem").isNotNull(), col("record")))
        .drop("fields", "attributes")
    )


def _parse_cell(field: Column, attribute: Column) -> Column:
    is_missing = field == MISSING_VALUE_MARKER
    is_numeric = attribute.data_type == "numeric"
    text = _unquote(field)
    is_valid = (
        when(is_missing, True)
        .when(is_numeric, parse_decimal(text).isNotNull())
        .otherwise(attribute.allowed.isNull() | array_contains(attribute.allowed, text))
    )
    return struct(
        *aliased(
            number_value=when(is_numeric, parse_decimal(text)),
            text_value=when(~is_numeric & ~is_missing, text),
            is_valid=is_valid,
        )
    )


def _split_values(text: Column) -> Column:
    """Split on commas outside single-quoted values and trim each value, preserving its quotes."""
    values = regexp_extract_all(
        concat(lit(","), text), lit(_VALUE_AFTER_COMMA_PATTERN), 1
    )
    return transform(values, _trim)


def _trim(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _unquote(text: Column) -> Column:
    is_quoted = text.startswith("'") & text.endswith("'") & (length(text) > 1)
    return when(is_quoted, substr(text, lit(2), length(text) - 2)).otherwise(text)
