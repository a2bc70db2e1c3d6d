"""From raw documents to packed training sequences.

Stages run in order, each on all that the one before kept:

1. quality_rules: documents that fail the base rules or a learnt cutoff go
2. exact_dedup: one document of each group of identical texts stays
3. near_dedup: one document of each group of near copies stays
4. secret_scan: secret values in the texts are replaced
5. packing: the texts are tokenised and packed into fixed windows

A stage is a function of (spark, docs, data_dir). All but the last return the
columns of the documents table. Stages that work on texts in Python let the
session hand over few at a time, so that long texts fit a small executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagehand.llm.exact_dedup import drop_exact_duplicates
from stagehand.llm.packing import default_tokenizer, pack_documents
from stagehand.llm.quality import drop_bad_documents
from stagehand.llm.secrets import redact_secrets
from stagehand.llm.simhash import drop_near_duplicates
from stagehand.llm.texts import hand_over_few, stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_bad_documents(docs, table(spark, data_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    hand_over_few(spark)
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    hand_over_few(spark)
    return redact_secrets(docs, n_chars="n_chars")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    hand_over_few(spark)
    return pack_documents(docs, default_tokenizer(), ["doc_id"])


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as
    Parquet below the session's checkpoint folder and read back."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
