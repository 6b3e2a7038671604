"""Corpus jobs over a folder of tables: each reads its tables whole and reports per row.

Every job is a function of the session and the folder that holds
``documents.parquet`` and the other tables. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import (
    conversation_repair,
    language_id,
    merge_queue,
    near_duplicates,
    phrase_index,
    private_data,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    url_rules,
    vector_search,
    whitening,
)
from reeltally.llm.storage import new_folder, send_package
from reeltally.llm.url_rules import Rule

END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
NEIGHBOURS = 5
COMPONENTS = 32


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then report each document's place and checksum from them."""
    target = new_folder(spark, "tokens")
    token_files.write_token_files(
        _table(spark, folder, "documents"), target, _tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents, by a hash of their id, is never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's bytes and tokens, and mark those over the token limit."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, reported as digests of the ids and of the decoded text."""
    coded = merge_queue.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text statistics."""
    return quality.quality_report(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    marked = private_data.mark_private(_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    of_kind = lambda number: F.filter("spans", lambda s: s["kind"] == number)
    patterns = F.filter("spans", lambda s: s["kind"] < private_data.KINDS.index("term"))
    return marked.select(
        "doc.doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(private_data.PATTERNS)),
        _sha256(private_data.span_list(patterns)).alias("base_sha256"),
        private_data.span_list(F.col("spans")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its group of near duplicates, and keep the group's first."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many words of every document come from the benchmark's items, and which items."""
    found = phrase_index.with_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by the given rules, else by rules mined from their verdicts."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages that stand earlier in the corpus."""
    found = repeated_passages.repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0), lambda n, r: n + r["stop"] - r["start"])
    return found.select("doc_id", "n_words", removed.cast("long").alias("n_removed"), "kept_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest other embeddings of every fiftieth one, by inner product."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings by their leading principal components."""
    return whitening.whiten(_table(spark, folder, "embeddings"), COMPONENTS)


def conversation_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair the given turns: faults and cheapest edits of each conversation, and a digest of its repaired text.

    ``conversations`` lists the ids to report; one without turns has no faults and no edits.
    """
    send_package(turns.sparkSession)
    report, repaired = conversation_repair.repair(turns)
    same = F.col("id").eqNullSafe(F.col("conv_id"))
    digests = conversation_repair.text_digests(repaired)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = ids.join(report, same, "left").drop("conv_id").join(digests, same, "left")
    numbers = ("gaps", *conversation_repair.COUNTS, "cost")
    return found.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", _sha256(F.lit(""))).alias("repaired_sha256"),
    )
