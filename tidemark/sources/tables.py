"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "trips",
    "zones",
    "weather_payloads",
    "prediction_log",
    "actual_feed",
    "score_requests",
    "registry_events",
)


class MissingColumnError(ValueError):
    """A required input column is absent."""

    def __init__(self, table: str, column: str):
        super().__init__(f"{table} lacks required column {column!r}")
        self.table = table
        self.column = column


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: tuple[str, ...], table: str) -> None:
    """Fail naming the first absent column. Reads only the schema, never rows."""
    present = set(df.columns)
    for column in required:
        if column not in present:
            raise MissingColumnError(table, column)
