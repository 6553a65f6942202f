"""Brute-force helpers shared by the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")


@pytest.fixture(scope="session")
def frame(spark):
    """Small tables of (doc_id, text) rows."""
    return lambda rows, schema="doc_id long, text string": spark.createDataFrame(rows, schema)
