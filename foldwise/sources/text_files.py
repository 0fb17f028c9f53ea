"""Read and process whole text files as a DataFrame of `file_path` and `body`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    transform,
)

from foldwise.functions.numeric import integer_divide
from foldwise.runtime import get_target_parallelism

RECORDS_PER_CHUNK = 500


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files into `file_path`, `written_at` and a UTF-8 `body` with the byte order mark stripped."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    text = make_valid_utf8(col("content").cast("string"))
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("written_at"),
        ltrim(text, lit("\N{ZERO WIDTH NO-BREAK SPACE}")).alias("body"),
    )


def after(items: Column, count: Column | int) -> Column:
    """Drop the first `count` elements of an array."""
    return F.slice(items, lit(count) + 1, size(items))


def explode_records(files: DataFrame) -> DataFrame:
    """Explode each file's `records` array into one row per `record`, with a 1-based `record_no`.

    Records are repartitioned in chunks, so a large file is parsed in parallel and the file's other
    columns, such as its header, are shuffled only once per chunk.
    """
    passthrough_cols = [name for name in files.columns if name != "records"]
    last_chunk_no = integer_divide(size("records"), RECORDS_PER_CHUNK).cast("int")
    chunks = transform(
        sequence(lit(0), last_chunk_no),
        lambda chunk_no: F.slice(
            "records", chunk_no * RECORDS_PER_CHUNK + 1, RECORDS_PER_CHUNK
        ),
    )
    record_no = col("chunk_no") * RECORDS_PER_CHUNK + col("offset") + 1
    return (
        files.select(*passthrough_cols, posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(
            get_target_parallelism(files.sparkSession), "file_path", "chunk_no"
        )
        .select(
            *passthrough_cols, "chunk_no", posexplode("chunk").alias("offset", "record")
        )
        .select(*passthrough_cols, record_no.alias("record_no"), "record")
    )


def bad_records(records: DataFrame) -> DataFrame:
    """Return the records with a non-null `problem`, along with their file path, for quarantine."""
    return records.filter(col("problem").isNotNull()).select(
        "file_path", "record_no", "record", "problem"
    )


def with_bad_record_count(df: DataFrame, records: DataFrame) -> DataFrame:
    """Add `n_bad`, the number of bad records in each row's file."""
    counts = bad_records(records).groupBy("file_path").agg(F.count("*").alias("n_bad"))
    return df.join(counts, "file_path", "left").fillna(0, ["n_bad"])
