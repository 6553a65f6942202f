"""From raw documents to token ids: the corpus stages in order.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; `run` writes each result as Parquet to the
session's shared folder, and the next stage reads it from there. All stages but the last return the columns they were
given. Empty tables pass through, and columns that a stage doesn't use stay untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, decontaminate, language_id, near_duplicates, secret_scan
from tidemark.sources.tables import read_table
from tidemark.workspace import new_folder


def _whole(docs: DataFrame) -> DataFrame:
    """The documents as one column, so that a stage's own columns can't clash with theirs."""
    return docs.select(F.struct("*").alias("document"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts that have no letter."""
    model = language_id.train(docs)
    found = _whole(docs).withColumn("found", language_id.identify(F.col("document.text"), model))
    some_letter = F.col("found.lang") != language_id.UNKNOWN
    return found.where(some_letter if model.classes else F.lit(True)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    marked = decontaminate.mark_contaminated(_whole(docs), read_table(spark, data_dir, "benchmark"), "document.text")
    return marked.where(~F.col("found.contaminated")).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask, and count the characters anew where that changed a text."""
    network = secret_scan.train(docs)
    found = _whole(docs).withColumn("spans", secret_scan.secrets(F.col("document.text"), network))
    text = secret_scan.redact(F.col("document.text"), F.col("spans"))
    clean = found.select("document", text.alias("text"), (F.size("spans") > 0).alias("changed"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("document.n_chars"))}
    return clean.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, the text's BPE ids as packed 32-bit integers, and their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = docs.withColumn("token_ids", byte_pairs.encode(F.col("text"), path))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
