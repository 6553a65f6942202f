"""Streaming reads of the input tables, and running a query until its input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a file stream with the schema of its current files.

    The pattern matches the table's file or folder, so new files landing
    beside it are picked up by later triggers.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet*"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to process all its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
