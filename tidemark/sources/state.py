"""Tables that one application derives and later ones go on using: references, baselines, and which version is current.

They lie in the shared folder under the name of the input folder, so every application over the same input finds them.
An entry has its rows and the list of input files that they came from. It is published by appending one line to its
table of entries, after all else is written: others see the whole entry or none of it, and nothing is ever overwritten.
An entry counts as long as its files are unchanged.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import shared_root


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:20]


def folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where `name` is kept for an input folder."""
    return f"{shared_root(spark)}/tidemark/state/{_digest(data_dir.rstrip('/'))}/{name}"


def input_files(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """(path, length, modificationTime) of the tables' files; their content is not read."""
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.select("path", "length", "modificationTime")


def kept(spark: SparkSession, data_dir: str, name: str, key: object, tables: tuple[str, ...], build: Callable[[], DataFrame], may_grow: bool = False) -> DataFrame:
    """The table stored as `name` under `key`, built and stored first if there is none for the present input.

    With `may_grow`, new files beside those that an entry came from leave it valid, as for a baseline that is measured once.
    """
    root = f"{folder(spark, data_dir, name)}/{_digest(key)}"
    files = input_files(spark, data_dir, tables)
    try:
        entries = [r["entry"] for r in spark.read.parquet(f"{root}/entries").orderBy("written_at").collect()]
    except AnalysisException:
        entries = []
    for entry in entries:
        known = spark.read.parquet(f"{root}/{entry}/inputs")
        if known.subtract(files).isEmpty() and (may_grow or files.subtract(known).isEmpty()):
            return spark.read.parquet(f"{root}/{entry}/rows")
    entry = uuid.uuid4().hex
    files.write.parquet(f"{root}/{entry}/inputs")
    build().write.parquet(f"{root}/{entry}/rows")
    spark.range(1).select(F.lit(entry).alias("entry"), F.current_timestamp().alias("written_at")).write.mode("append").parquet(f"{root}/entries")
    return spark.read.parquet(f"{root}/{entry}/rows")


def point(spark: SparkSession, data_dir: str, name: str, version: str) -> None:
    """Make `version` the current one of `name`. Pointers are appended, so moving one deletes nothing."""
    line = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("moved_at"))
    line.write.mode("append").parquet(f"{folder(spark, data_dir, name)}/pointer")


def current(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The version that `name` points at, or None before the first."""
    try:
        return spark.read.parquet(f"{folder(spark, data_dir, name)}/pointer").select(F.max_by("version", "moved_at")).first()[0]
    except AnalysisException:
        return None
