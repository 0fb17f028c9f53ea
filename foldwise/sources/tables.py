"""Read and write CSV, JSON and Parquet tables with options that make round trips lossless."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.functions.columns import quoted

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
# By default, Spark reads both unquoted and quoted empty fields as null. Setting nullValue to a sentinel
# that appears in no file keeps unquoted empty fields null and reads quoted ones as empty strings.
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": uuid.uuid4().hex},
    "json": {},
    "parquet": {},
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table at `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a file or directory, inferring CSV and JSON column types if no schema is given.

    CSV files are splittable only with `multiline=False`, which requires that no field contains a line break.
    Use `read_numbered_csv` for very large files that may contain multiline fields.
    """
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    if not multiline:
        reader = reader.option("multiLine", False)
    if schema is None:
        return reader.option("inferSchema", True).load(path)
    return reader.schema(schema).load(path).select(*map(quoted, schema.names))


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write a table partitioned by the `partition_by` columns. Fail if `path` exists, unless `append` is set."""
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.partitionBy(*partition_by).mode(
        "append" if append else "errorifexists"
    ).save(path)
