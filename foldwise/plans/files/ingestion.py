"""Jobs that ingest collections of text files into tables.

Files are read from a stored table of paths and contents, or directly from the file system if `folder` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime import together, repartition_if_needed
from foldwise.sources.arff_files import ArffFiles
from foldwise.sources.csv_files import CsvFiles
from foldwise.sources.outputs import JobOutput
from foldwise.sources.portfolio_files import parse_portfolio_entries
from foldwise.sources.result_files import read_trial_logs
from foldwise.sources.tables import load_table
from foldwise.sources.text_files import read_folder


def read_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Infer the schemas of CSV files, write their typed values and bad records, and return column metadata."""
    files = CsvFiles(_load_files(spark, data_dir, "input_files", folder))
    output = JobOutput(spark, output_dir, "read_csv_files")
    column_metadata = output.table(files.columns(), "columns")
    output.tables(
        values=files.typed_values(column_metadata), bad_records=files.bad_records()
    )
    return column_metadata


def read_arff_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse ARFF files, write their typed values and bad records, and return their declared attributes."""
    files = ArffFiles(_load_files(spark, data_dir, "input_files", folder))
    JobOutput(spark, output_dir, "read_arff_files").tables(
        values=files.typed_values(), bad_records=files.bad_records()
    )
    return files.columns()


def read_portfolio_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse and validate JSON portfolio entries. Only the written table includes the `params` column."""
    entries = parse_portfolio_entries(
        repartition_if_needed(
            _load_files(spark, data_dir, "input_files", folder), "file_path"
        )
    )
    return (
        JobOutput(spark, output_dir, "read_portfolio_files")
        .table(entries, "entries")
        .drop("params")
    )


def ingest_result_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load search result files into one trial table partitioned by method, and quarantine unreadable input."""
    logs = read_trial_logs(_load_files(spark, data_dir, "result_files", folder))
    output = JobOutput(spark, output_dir, "ingest_result_files")
    trials, _ = together(
        spark,
        lambda: output.table(logs.trials, "trials", partition_by=["method"]),
        lambda: output.tables(
            bad_records=logs.bad_records, skipped_files=logs.skipped_files
        ),
    )
    return trials.drop("fields")


def _load_files(
    spark: SparkSession, data_dir: str, table_name: str, folder: str | None
) -> DataFrame:
    return (
        load_table(spark, data_dir, table_name)
        if folder is None
        else read_folder(spark, folder)
    )
