"""Read CSV files with different schemas in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lower, posexplode, size, when

from foldwise.functions.columns import aliased
from foldwise.functions.delimited import (
    csv_fields,
    csv_records,
    record_problem,
    repaired_names,
)
from foldwise.functions.missing import NULL_STRINGS, present_text
from foldwise.functions.text import parse_decimal, parse_integer
from foldwise.operators.relational.joins import join_lookup
from foldwise.runtime import materialize
from foldwise.sources.text_files import (
    bad_records,
    explode_records,
    with_bad_record_count,
)

COLUMN_KEY = ["file_path", "position"]


class CsvFiles:
    """Reader for the `.csv` files in a DataFrame of `file_path` and `body`. Parses them into records once."""

    def __init__(self, files_df: DataFrame):
        lines_df = files_df.filter(col("file_path").endswith(".csv")).select(
            "file_path", csv_records("body").alias("lines")
        )
        n_fields = size(csv_fields(get("lines", 0)))
        records_df = explode_records(
            lines_df.select(
                "file_path", *aliased(n_fields=n_fields, records=col("lines"))
            )
        )
        parsed_df = materialize(
            records_df.withColumn("fields", csv_fields("record"))
            .withColumn("problem", record_problem("record", "fields", col("n_fields")))
            .withColumn("record", when(col("problem").isNotNull(), col("record")))
            .withColumn("record_no", col("record_no") - 1)
        )
        self._headers = parsed_df.filter(col("record_no") == 0)
        self._records = parsed_df.filter(col("record_no") > 0)

    def bad_records(self) -> DataFrame:
        """Return records with an unclosed quote or the wrong field count."""
        return bad_records(self._records)

    def columns(self) -> DataFrame:
        """Return one row per file and column with its sanitized name, inferred type, counts and mean.

        The inferred type is the first of empty, long, double, boolean and string that matches all values.
        """
        names_df = self._headers.select(
            "file_path",
            posexplode(repaired_names("fields")).alias("position", "column_name"),
        )
        n_values = count("text")
        is_numeric = count("number") == n_values
        data_type = (
            when(n_values == 0, "empty")
            .when(count("integer") == n_values, "long")
            .when(is_numeric, "double")
            .when(count("flag") == n_values, "boolean")
            .otherwise("string")
        )
        agg_exprs = aliased(
            data_type=data_type,
            n_values=n_values,
            n_missing=count("*") - n_values,
            mean=when(is_numeric, avg("number")),
        )
        stats_df = names_df.join(
            self._cells().groupBy(COLUMN_KEY).agg(*agg_exprs), COLUMN_KEY, "left"
        )
        return (
            with_bad_record_count(stats_df, self._records)
            .fillna({"data_type": "empty", "n_values": 0, "n_missing": 0})
            .select(
                *COLUMN_KEY,
                "column_name",
                "data_type",
                "n_values",
                "n_missing",
                "n_bad",
                "mean",
            )
        )

    def typed_values(self, schema_df: DataFrame) -> DataFrame:
        """Return one row per field of each valid record, populating the value column for its type in `schema_df`."""
        cells_df = join_lookup(
            self._cells(),
            schema_df.select(*COLUMN_KEY, "column_name", "data_type"),
            COLUMN_KEY,
        )
        source_col_by_type = {
            "long": "integer",
            "double": "number",
            "boolean": "flag",
            "string": "text",
        }
        value_cols = (
            when(col("data_type") == data_type, col(source_col)).alias(
                f"{data_type}_value"
            )
            for data_type, source_col in source_col_by_type.items()
        )
        return cells_df.select(
            "file_path", "record_no", "position", "column_name", *value_cols
        )

    def _cells(self) -> DataFrame:
        """Explode valid records into fields and try parsing each field as every candidate type."""
        fields_df = self._records.filter(col("problem").isNull()).select(
            "file_path", "record_no", posexplode("fields").alias("position", "field")
        )
        lowercase_field = lower("field")
        return fields_df.withColumns(
            {
                "text": present_text("field", ("", *NULL_STRINGS)),
                "integer": parse_integer("field"),
                "number": parse_decimal("field"),
                "flag": when(
                    lowercase_field.isin("true", "false"), lowercase_field == "true"
                ),
            }
        )
