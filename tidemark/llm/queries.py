"""Jobs over whole corpus tables, each taking (spark, data_dir) and returning one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_pairs,
    decontaminate,
    language_id,
    license_scan,
    main_text,
    near_duplicates,
    quality_rules,
    repeated_text,
    secret_scan,
    shard_balance,
    token_alignment,
    turn_repair,
    web_archive,
)
from tidemark.sources.tables import read_table
from tidemark.workspace import new_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its group of near duplicates."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts for the quality rules, and whether it passes them."""
    measured = quality_rules.measure_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = quality_rules.passes(quality_rules.BASE_RULES)
    return measured.select(
        "doc_id",
        *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~base).alias("base_failed"),
        (base & quality_rules.passes(quality_rules.QUALITY_RULES)).alias("kept"),
    )


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's BPE ids and their decoded text, as counts and digests."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = read_table(spark, data_dir, "documents").select("doc_id", byte_pairs.round_trip(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and which items they come from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.mark_contaminated(documents, read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "found.contaminated",
        F.size("found.near_items").cast("long").alias("n_near_items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes that an earlier document has too, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = repeated_text.remove_repeats(documents)
    return kept.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.rest", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials: counts by pattern, and all spans as kind:start:end."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = secret_scan.train(documents)
    found = documents.select("doc_id", secret_scan.secrets(F.col("text"), network).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices: how many, where, and of which licences."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = license_scan.scan_licenses(documents, license_scan.word_weights(documents))
    whole = F.filter("licenses.matches", lambda m: m["whole"])
    found = scanned.select("doc_id", "licenses.n_words", F.col("licenses.matches").alias("matches"), whole.alias("whole"))
    base = found.withColumn("base", F.filter("whole", lambda m: m["base"]))
    named = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("base", lambda m: m["start"])
    return base.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        named("base").alias("base_labels"),
        named("whole").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through WARC archives and their capture index."""
    pages = read_table(spark, data_dir, "pages")
    return web_archive.read(web_archive.write(pages, new_folder(spark, "archives")), pages)


def aligned_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's tokens under two tokenizers: common groups, links and how usual the linked ids are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digested = aligned.withColumn("groups", F.coalesce(F.sha2("groups", 256), F.lit("")))
    rated = token_alignment.rate_links(digested)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard and place in it; numbers of rows differ by one at most, and equal texts stay together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    documents = read_table(spark, data_dir, "documents").select("doc_id", size, F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest"))
    dealt = shard_balance.deal_to_shards(documents, F.array("digest"), n_shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the result for every row of (conv_id, turns)."""
    ordered = conversations.select("conv_id", turn_repair.in_order(F.col("turns")).alias("turns"))
    repaired = ordered.select("conv_id", turn_repair.missing_turns(F.col("turns")).alias("gaps"), turn_repair.repair(F.col("turns")).alias("found"))
    lines = F.zip_with("found.roles", "found.texts", lambda role, text: F.concat(role, F.lit(":"), text))
    counts = [f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    return repaired.select("conv_id", "gaps", *counts, F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
