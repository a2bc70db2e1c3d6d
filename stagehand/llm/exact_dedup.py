"""Exact duplicates by distributed MSD radix partitioning.

Documents are split by their leading bytes, each group again by its next
bytes, and so on, until a group holds one document or its texts have ended.
Texts whose group ends together are equal byte for byte: no digest decides.

A level's digit is a run of successive bytes, four times as wide as the one
before, so a text of any length takes few levels. Only the digits of documents
still in a shared group matter; most documents leave at the first level. A
group is counted by partial aggregation, so a text that holds a third of all
rows arrives as one row per task, and its members find their group through a
join that adaptive execution can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.texts import numbered_copy, packed, quoted, stored, table, without_rows
from stagehand.runtime import materialize

FIRST_DIGIT = 32  # bytes
WIDER = 4  # each digit's width over that of the one before


def equal_text_groups(rows: DataFrame, row: str, text: str, first_digit: int = FIRST_DIGIT) -> DataFrame:
    """Groups of two or more rows with identical texts: ``row``, ``group``.

    ``rows`` is a stored frame with unique ids in ``row``. NULL counts as an
    empty text. ``group`` is the smallest row id of the group. Rows whose text
    occurs once are not returned.
    """
    content = F.coalesce(quoted(text), F.lit("")).cast("binary")
    source = rows.select(quoted(row).alias("row"), content.alias("bytes"))
    start, width, active, ended = 0, first_digit, None, []
    while True:
        digits = source.where(F.length("bytes") >= start).select(
            "row",
            F.substring("bytes", start + 1, width).alias("digit"),
        )
        if active is None:
            digits = digits.withColumn("group", F.lit(0).cast("bigint"))
        else:
            # Stored, since it is read twice and most rows have left by now.
            digits = stored(digits.join(active, "row"))
        groups = materialize(
            digits.groupBy("group", "digit")
            .agg(F.min("row").alias("next"), F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .drop("n")
        )
        members = materialize(
            digits.join(groups, ["group", "digit"]).select(
                "row", F.col("next").alias("group"), (F.length("digit") < width).alias("ended")
            )
        )
        ended.append(members.where("ended").select("row", "group"))
        active = members.where("NOT ended").select("row", "group")
        if active.isEmpty():
            return reduce(DataFrame.unionAll, ended)
        start, width = start + width, width * WIDER


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the group of identical texts it belongs to.

    Columns: the id, ``keep_id`` (id of the row that stays: the group's
    largest), ``group_size``, ``kept`` and ``text_sha256``. A NULL text equals
    an empty one. Of rows that share the largest id, one stays. A NULL id is
    smaller than any other. An empty table gives an empty result.
    """
    copy = numbered_copy(docs.select(quoted(doc_id).alias("id"), quoted(text).alias("text")), "row")
    return _verdicts(copy, "id", "text").select(
        F.col("id").alias(doc_id), "keep_id", "group_size", "kept", "text_sha256"
    )


def _verdicts(copy: DataFrame, doc_id: str, text: str) -> DataFrame:
    groups = materialize(equal_text_groups(copy, "row", text))
    ids = copy.select("row", quoted(doc_id).alias("id"))
    stays = materialize(
        groups.join(ids, "row")
        .groupBy("group")
        .agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("size"))
    )
    shared = groups.join(stays, "group").select("row", "stays", "size")
    own = copy.select(
        "row", quoted(doc_id).alias("id"), F.sha2(F.coalesce(quoted(text), F.lit("")).cast("binary"), 256).alias("text_sha256")
    )
    return own.join(shared, "row", "left").select(
        "row",
        "id",
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("size").isNull() | (F.col("stays.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of identical texts, all columns kept."""
    copy = numbered_copy(docs.select(packed(docs).alias("doc")), "row")
    flat = copy.select("row", F.col("doc").getField(doc_id).alias("id"), F.col("doc").getField(text).alias("text"))
    groups = materialize(equal_text_groups(flat, "row", "text"))
    stays = (
        groups.join(flat.select("row", "id"), "row").groupBy("group").agg(F.max(F.struct("id", "row")).alias("stays"))
    )
    dropped = materialize(
        groups.join(materialize(stays), "group").where("row <> stays.row").select("row")
    )
    return without_rows(copy, dropped, "row").select("doc.*")


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which of them stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))
