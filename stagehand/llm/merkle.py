"""Merkle manifest of a document table.

Every row has a digest, its leaf. The leaves of a source, in the order of their
ids, are hashed in runs of 16 until one digest is left; the digests of all
sources, in order, likewise give the root. Whoever knows the root can check any
row by a few digests, its siblings on the way up.

The manifest is a store of records from a digest to the digests it was made of,
one table for each level. A node's place is a path of hexadecimal digits, its
ranks from the root down. Proofs are found from the root: each step looks up the
records of the nodes reached and follows the digits of the leaves asked for. It
keeps the children left and right of the one that it follows. Turned around,
these are the siblings from the leaf up. Leaves below the same node share its
way, so a step handles each node once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.texts import quoted, stored
from stagehand.operators.numbering import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """Lowercase hex SHA-256 of a row: each value's length in bytes, a colon and
    the value, or ``-`` for NULL, so that no two different rows read alike."""

    def field(value: Column) -> Column:
        written = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _joined(digests: Column) -> Column:
    return F.concat_ws("", digests)


def _digits(number: Column, count: Column | int) -> Column:
    return F.lpad(F.hex(number), count if isinstance(count, Column) else F.lit(count), F.lit("0"))


def _n_digits(count: int) -> int:
    """Levels of a tree of ``count`` leaves: digits of its last leaf's number."""
    return len(f"{count - 1:x}") if count > 1 else 0


def _parent(path: str = "path") -> Column:
    return F.expr(f"left({path}, length({path}) - 1)")


@dataclass
class Manifest:
    """Leaves with their paths, and the records of every level from the lowest up.

    Paths have ``source_digits`` digits down to a source's own root. ``root`` is
    NULL for an empty table.
    """

    root: str | None
    leaves: DataFrame
    levels: list[DataFrame]
    source_digits: int


def build_manifest(leaves: DataFrame, source: str, order: str, leaf: str = "leaf") -> Manifest:
    """Hash the digests in ``leaf`` up to one root.

    Sources are ordered by their UTF-8 bytes, NULL first; so are leaves by
    ``order`` within a source, equal ones by their other columns. ``leaves`` of
    the result keeps all columns and adds ``path``. A source may hold any share of
    the rows: leaves are numbered over all sources at once, and no task gets more
    than runs of 16 digests.
    """
    numbered = number_rows(leaves, [source, order], "__n")
    sources = number_rows(
        numbered.groupBy(quoted(source).alias("__source")).agg(F.min("__n").alias("__first"), F.count(F.lit(1)).alias("__count")),
        ["__first"], "__place",
    )
    n_sources, largest = sources.agg(F.count(F.lit(1)), F.max("__count")).first()
    top, height = _n_digits(n_sources), _n_digits(largest or 0)
    digits = F.when(F.col("__count") > 1, F.length(F.hex(F.col("__count") - 1))).otherwise(0)
    path = F.concat(_digits(F.col("__place") - 1, top), _digits(F.col("__n") - F.col("__first"), digits))
    placed = stored(
        numbered.join(sources, quoted(source).eqNullSafe(F.col("__source"))).select(*map(quoted, leaves.columns), path.alias("path"))
    )

    levels: list[DataFrame] = []

    def grow(nodes: DataFrame) -> DataFrame:
        children = F.transform(F.sort_array(F.collect_list(F.struct("path", "digest"))), lambda child: child["digest"])
        parents = nodes.groupBy(_parent().alias("path")).agg(children.alias("children"))
        levels.append(stored(parents.select("path", F.sha2(_joined(F.col("children")), 256).alias("digest"), "children")))
        return levels[-1].select("path", "digest")

    nodes = placed.select("path", quoted(leaf).alias("digest"))
    complete = [nodes.where(F.length("path") == top)]
    for _ in range(height):
        nodes = grow(nodes.where(F.length("path") > top))
        complete.append(nodes.where(F.length("path") == top))
    nodes = reduce(DataFrame.unionByName, complete)
    for _ in range(top):
        nodes = grow(nodes)
    root = nodes.first() if n_sources else None
    return Manifest(root and root["digest"], placed, levels, top)


def prove(manifest: Manifest, requests: DataFrame, claim: str) -> DataFrame:
    """What the manifest says about each request, a row with the ``path`` of a leaf.

    Adds ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (a
    digest of all siblings from the leaf up, left to right), ``folded_root`` (the
    root that these siblings give with the digest in ``claim``) and ``verified``,
    whether that is the root.
    """
    top, keep = manifest.source_digits, [c for c in requests.columns if c not in ("path", claim)]
    way = "array<struct<before: string, after: string>>"
    asked = requests.select(
        "path", _parent().alias("parent"),
        F.struct(F.right("path", F.lit(1)).alias("digit"), quoted(claim).alias("claim"), F.struct(*map(quoted, keep)).alias("row")).alias("ask"),
    )

    def step(children: Column, at: Column) -> Column:
        """The siblings before and after the child at a place (from 0)."""
        return F.struct(
            _joined(F.slice(children, F.lit(1), at)).alias("before"), _joined(F.slice(children, at + 2, F.size(children))).alias("after")
        )

    def answers(found: DataFrame) -> DataFrame:
        """From ``ask``, ``leaf``, ``subroot`` and the way down."""
        up = F.reverse("way")
        fold = lambda digest, siblings: F.sha2(F.concat(siblings["before"], digest, siblings["after"]), 256)
        return found.select(
            "ask.row.*", "leaf", "subroot", F.lit(manifest.root).alias("root"),
            F.sha2(_joined(F.transform(up, lambda s: F.concat(s["before"], s["after"]))), 256).alias("proof_sha256"),
            F.aggregate(up, F.col("ask.claim"), fold).alias("folded_root"),
        ).withColumn("verified", F.col("folded_root") == F.col("root"))

    def below(opened: DataFrame, wanted: DataFrame, single: bool) -> DataFrame:
        """Answers for the leaves right below the opened nodes; ``single`` ones are their source's only row."""
        groups = wanted.groupBy("parent").agg(F.collect_list("ask").alias("asks"))
        met = opened.join(groups, F.col("path") == F.col("parent")).where("children IS NOT NULL").withColumn("ask", F.explode("asks"))
        at = F.conv("ask.digit", 16, 10).cast("int")
        leaf = F.get("children", at)
        return answers(
            met.select(
                "ask", leaf.alias("leaf"), (leaf if single else F.col("subroot")).alias("subroot"),
                F.concat("way", F.array(step(F.col("children"), at))).alias("way"),
            )
        )

    # A table of one row is its own root.
    root = F.lit(manifest.root)
    alone = asked.where(F.length("path") == 0).select("ask", root.alias("leaf"), root.alias("subroot"), F.array().cast(way).alias("way"))
    results = [answers(alone)]
    if manifest.levels:
        reached = manifest.levels[-1].select(
            "path", "digest", F.when(F.lit(top == 0), F.col("digest")).alias("subroot"), F.array().cast(way).alias("way")
        )
    for height in range(len(manifest.levels), 0, -1):
        # Equal digests have equal children, so one record is enough.
        records = manifest.levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        depth = len(manifest.levels) - height
        if height == 1:
            reached = reached.repartition("path")  # the widest step
        opened = reached.join(records, "digest", "left")
        if depth == top - 1:
            results.append(below(opened, asked.where(F.length("path") == top), single=True))
        elif height == 1:
            results.append(below(opened, asked.where(F.length("path") > top), single=False))

        def follow(child: Column, at: Column) -> Column:
            return F.struct(
                F.concat("path", F.hex(at)).alias("path"),
                child.alias("digest"),
                (child if depth == top - 1 else F.col("subroot")).alias("subroot"),
                F.concat("way", F.array(step(F.col("children"), at))).alias("way"),
            )

        # The root of a lower tree waits until its level's turn.
        here = F.array(F.struct("path", "digest", "subroot", "way"))
        reached = opened.select(F.inline(F.coalesce(F.transform("children", follow), here)))
    return reduce(DataFrame.unionByName, results)


def verify_documents(docs: DataFrame, now: Mapping[str, str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Make a manifest of ``docs`` and check a copy of them against it.

    ``fields`` are the id, the source and the other columns that a leaf covers.
    ``now`` names, for columns of ``docs``, those that hold the copy's values. One
    row per document: its id and the columns of :func:`prove`; a copy that differs
    in any covered column is not verified. NULLs are values of their own, and
    repeated rows are leaves each.
    """
    doc_id, source, *_ = fields
    original = row_digest([quoted(c) for c in fields])
    changed = reduce(Column.__or__, [~quoted(c).eqNullSafe(quoted(n)) for c, n in now.items()], F.lit(False))
    leaves = docs.select(
        quoted(doc_id), quoted(source).alias("__group"), original.alias("leaf"),
        F.when(changed, row_digest([quoted(now.get(c, c)) for c in fields])).alias("copy"),
    )
    manifest = build_manifest(leaves, "__group", doc_id)
    requests = manifest.leaves.select(quoted(doc_id), "path", F.coalesce("copy", "leaf").alias("copy"))
    return prove(manifest, requests, "copy")
