"""Export the training table for use by other tools."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.relational.reshape import union_tagged
from foldwise.plans import inputs
from foldwise.runtime import map_concurrently
from foldwise.sources.outputs import JobOutput
from foldwise.sources.tables import FILE_FORMATS

# One column for each kind of value that a round trip through a text format could corrupt.
CHECKED_COLUMNS = (
    "term_months",
    "income",
    "debt_ratio",
    "purpose",
    "has_phone",
    "applied_at",
    "full_name",
    "note",
)


def export_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all loans as CSV, JSON and Parquet, partitioned by term, and return the reloaded rows."""
    loans = inputs.load_loans(spark, data_dir)
    output = JobOutput(spark, output_dir, "export_and_reload")
    reloaded = map_concurrently(
        spark, lambda fmt: output.table(loans, fmt, fmt, ["term_months"]), FILE_FORMATS
    )
    return union_tagged(dict(zip(FILE_FORMATS, reloaded)), "file_format").select(
        "file_format", "row_id", *CHECKED_COLUMNS
    )
