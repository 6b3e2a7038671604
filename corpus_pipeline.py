"""Prepare a document table as training data: filter, deduplicate, decontaminate, clean and tokenize.

Every stage takes the session, the documents that the stage before it kept,
and the folder of the other tables. All but the last return whole document
rows with the columns they had.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm import merge_queue, near_duplicates, phrase_index, private_data, quality
from reeltally.llm.storage import send_package, written


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text statistics are normal for their language and source."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no more than traces of the benchmark's items."""
    return phrase_index.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by labels; no document goes."""
    return private_data.without_private_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, with the decoded text beside the token ids."""
    return merge_queue.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next reads it."""
    send_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
