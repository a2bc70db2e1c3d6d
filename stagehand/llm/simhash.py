"""Near duplicates by SimHash fingerprints, searched with a pivot distance table.

Each text becomes 64 bits: a bit is set if most of the text's word shingles
have it set in their hash. Texts are linked when their fingerprints differ in
few bits, and linked texts form groups.

Distinct fingerprints are compared, not documents, so copies cost nothing.
Every fingerprint carries its Hamming distances to reference fingerprints (the
pivots). By the triangle inequality two fingerprints within k bits have all
these distances within k of each other: a pair whose largest difference is
above k is discarded, and only survivors are verified bit by bit. Pairs are
formed within buckets: with the 64 bits cut into k + 2 or more blocks, two
fingerprints within k bits agree on all but k of the blocks, so they meet in a
bucket of some choice of that many blocks. No pair within k bits is missed.

A bucket with very many fingerprints is cut into tiles, and each pair of tiles
returns only as many links as connect its fingerprints, not all its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from stagehand.llm.components import components
from stagehand.llm.texts import map_texts, numbered_copy, packed, quoted, table, without_rows
from stagehand.runtime import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = 8  # distances of one fingerprint fill the eight bytes of a long
TILE = 2000  # fingerprints of a bucket that one task compares with as many others
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text with no word.

    A-Z are lower-cased, words are runs without white space, and repeated
    shingles count each time. A text shorter than a shingle is one shingle.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(tokens) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and ``fp``, each text's fingerprint as a long."""
    return map_texts(
        docs, text, keep, lambda: lambda value: (fingerprint(value, words),), [StructField("fp", LongType())]
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivots() -> list[int]:
    """Reference fingerprints: hashes of 0, 1, 2..., spread evenly over all patterns."""
    return [_signed(xxhash.xxh64_intdigest(str(i).encode(), SEED)) for i in range(PIVOTS)]


def _distance_row(fp: Column) -> Column:
    """The distances to all pivots, one per byte."""
    row = F.lit(0).cast("bigint")
    for i, pivot in enumerate(_pivots()):
        row = row.bitwiseOR(F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(pivot))).cast("bigint"), 8 * i))
    return row


def _within(max_bits: int) -> Column:
    """Largest coordinate difference first, then the bits themselves."""
    close = F.lit(True)
    for i in range(PIVOTS):
        x, y = (F.shiftright(F.col(f"{s}.pivots"), 8 * i).bitwiseAND(F.lit(255)) for s in "xy")
        close = close & (F.abs(x - y) <= max_bits)
    return close & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)


def _block_masks(n: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on one.

    More fingerprints get longer masks, so that a bucket holds few by chance.
    """
    blocks = max_bits + 2
    while blocks < 16 and n > 8 << (64 * (blocks - max_bits) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - max_bits)]


def connecting_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect the fingerprints as all such links
    would: a spanning forest, at most one link per fingerprint."""
    fps = fps.astype(np.uint64)
    waiting, links = np.ones(len(fps), bool), []
    for first in range(len(fps)):
        if not waiting[first]:
            continue
        waiting[first], found = False, [first]
        while found:
            at = found.pop()
            near = np.flatnonzero(waiting & (np.bitwise_count(fps ^ fps[at]) <= max_bits))
            waiting[near] = False
            links.extend((at, int(i)) for i in near)
            found.extend(near.tolist())
    return links


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that
    connect whatever fingerprints within ``max_bits`` of each other connect."""
    masks = _block_masks(distinct.count(), max_bits)
    entries = distinct.select("fp", _distance_row(F.col("fp")).alias("pivots")).select(
        "fp", "pivots", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bits")
    )
    crowded = materialize(
        entries.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile)
    )
    usual = entries if crowded.isEmpty() else entries.join(crowded, ["choice", "bits"], "left_anti")
    x, y = usual.alias("x"), usual.alias("y")
    same = (F.col("x.choice") == F.col("y.choice")) & (F.col("x.bits") == F.col("y.bits"))
    links = x.join(y, same & (F.col("x.fp") < F.col("y.fp")) & _within(max_bits)).select(
        F.col("x.fp").alias("a"), F.col("y.fp").alias("b")
    )
    return links if usual is entries else links.unionAll(_tiled(entries, crowded, max_bits, tile))


def _tiled(entries: DataFrame, crowded: DataFrame, max_bits: int, tile: int) -> DataFrame:
    """Links within crowded buckets. A bucket's fingerprints are dealt over
    tiles; a fingerprint goes to every pair of tiles that has its own."""
    tiles = F.ceil(F.col("n") / tile).cast("int")
    dealt = (
        entries.join(crowded, ["choice", "bits"])
        .withColumn("tiles", tiles)
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
        .select("choice", "bits", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("choice", "bits", "fp", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        fps = group["fp"].to_numpy()
        links = np.array(connecting_links(fps, max_bits), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": fps[links[:, 0]], "b": fps[links[:, 1]]})

    return dealt.groupBy("choice", "bits", "one", "two").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id it is linked to, itself included.

    NULL and empty texts have fingerprint zero and are linked like any other.
    A NULL id never is the smallest, unless a group has no other. Rows with
    the same id are separate documents. An empty table gives an empty result.
    """
    found = _grouped(docs.select(quoted(doc_id).alias("id"), quoted(text).alias("text")), ["id"], "id", words, max_bits)
    return found.select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def _grouped(docs: DataFrame, keep: list[str], order: str, words: int, max_bits: int) -> DataFrame:
    """``keep``, ``fp`` and ``least``: the smallest ``order`` value of the document's group."""
    prints = materialize(fingerprints(docs, keep, "text", words))
    distinct = materialize(prints.groupBy("fp").agg(F.min(order).alias("least")))
    roots = materialize(components(near_links(distinct.select("fp"), max_bits)))
    linked = distinct.join(roots, F.col("fp") == F.col("node")).select("fp", "root", "least")
    groups = linked.groupBy("root").agg(F.min("least").alias("reached"))
    reached = linked.join(groups, "root").select("fp", "reached")
    least = materialize(
        distinct.join(reached, "fp", "left").select("fp", F.coalesce("reached", "least").alias("least"))
    )
    return prints.join(least, "fp").select(*keep, "fp", "least")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the
    smallest id (NULL last). Of rows that share it, one stays."""
    copy = numbered_copy(docs.select(packed(docs).alias("doc")), "row")
    flat = copy.select(
        "row",
        F.struct(
            F.col("doc").getField(doc_id).isNull().alias("no_id"), F.col("doc").getField(doc_id).alias("id"), "row"
        ).alias("rank"),
        F.col("doc").getField(text).alias("text"),
    )
    found = _grouped(flat, ["row", "rank"], "rank", words, max_bits)
    dropped = materialize(found.where("least.row <> row").select("row"))
    return without_rows(copy, dropped, "row").select("doc.*")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are close copies of one another."""
    return near_duplicates(table(spark, data_dir, "documents"))
