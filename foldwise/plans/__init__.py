"""End-to-end jobs that run on a directory of Parquet tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write results accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
