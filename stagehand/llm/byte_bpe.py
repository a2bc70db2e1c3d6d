"""Byte-level BPE encoding and decoding.

A text is split into words by a pattern, and each word's bytes are merged pair
by pair, lowest rank first. The merging is a fold in Spark's higher-order
functions over byte arrays of distinct words; the ranks are a literal in the
plan. Decoding joins the byte strings of the ids.

Most words of a corpus are few in kind. Words common in a bounded sample are
merged once and shared with all tasks; a document brings only its other
distinct words to the fold. What the sample holds changes the time taken, never
a result. No step moves a text to another task.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from stagehand.llm.texts import few_rows, quoted, table
from stagehand.runtime import read_text_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAMPLE_DOCS = 40_000  # documents searched for common words, roughly
COMMON = 2  # times a common word occurs in the sample
KNOWN = 50_000  # parts of texts whose ids a task remembers
NEW = 1 << 31  # marks a word still to be merged among a document's ids
NO_MERGE = 1 << 16  # above every rank
FREE = 1 << 62  # an empty slot of the merge table
EDGE = 0xFFFF  # stands for a token before a word's first and after its last
SLOTS = 1 << 18  # of the merge table, for vocabularies with ids below 2^16
_MIXERS = ((1640531527, 13), (1367130551, 29))  # odd multipliers and shifts that spread pairs over slots


_CUT = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")


def cut(text: str) -> list[str]:
    """``text`` cut at the spaces that a visible character follows.

    Such a space opens a match of the pattern whatever stands before it, so the
    parts can be split by themselves; all but the first get their space back.
    """
    return _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from a rank file."""
    lines = (line.split() for line in read_text_file(spark, path).splitlines())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


def _slots(pair):
    """The two places of a pair in the merge table, for numbers and columns."""
    if isinstance(pair, Column):
        return tuple(F.shiftright(pair * m, by).bitwiseAND(F.lit(SLOTS - 1)).cast("int") for m, by in _MIXERS)
    return tuple(pair * m >> by & SLOTS - 1 for m, by in _MIXERS)


def merge_table(ranks: dict[bytes, int]) -> list[int]:
    """A slot for each pair of tokens that merge: pair and rank in one number.

    A pair lies in one of its two slots, so looking it up takes two steps; one
    that finds its slot taken moves the other pair to that one's second slot.
    """
    slots = [FREE] * SLOTS
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            first, second = ranks.get(token[:cut]), ranks.get(token[cut:])
            if first is None or second is None:
                continue
            entry, at = first << 32 | second << 16 | rank, -1
            for _ in range(1000):
                one, two = _slots(entry >> 16)
                at = two if at == one else one
                entry, slots[at] = slots[at], entry
                if entry == FREE:
                    break
            else:
                raise ValueError("the merge table is too small for this vocabulary")
    return slots


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``then``."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


class ByteLinks:
    """Turns words into arrays of links, one for each byte, between two edges.

    A link is a token and the rank of what it and the next one merge to, in one
    number with the rank on top: the smallest link is the next to merge.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        single = np.array([ranks[bytes([b])] for b in range(256)])
        merged = np.array([ranks.get(bytes([x, y]), NO_MERGE) for x in range(256) for y in range(256)])
        self.pairs = merged << 16 | np.repeat(single, 256)
        self.last = NO_MERGE << 16 | single

    def of(self, words: list[str]) -> pa.ListArray:
        encoded = [word.encode() for word in words]
        lengths = np.array([len(word) for word in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
        links = self.last[data]
        links[:-1] = self.pairs[data[:-1] << 8 | data[1:]]
        ends = lengths.cumsum() - 1
        links[ends] = self.last[data[ends]]
        spread = np.full(len(data) + 2 * len(words), NO_MERGE << 16 | EDGE)
        spread[np.arange(len(data)) + 2 * np.repeat(np.arange(len(words)), lengths) + 1] = links
        return pa.ListArray.from_arrays(_offsets(lengths + 2), pa.array(spread))


def _offsets(sizes) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), pa.int32())


class Merges:
    """The fold of ranked merges, with the merge table as a literal."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # A constant that the optimizer turns into an array once, not per row.
        self.slots = F.from_json(F.lit(json.dumps(merge_table(ranks))), "array<bigint>")

    def words(self, words: Column) -> Column:
        """Ids of each of an array of words, given as ``ByteLinks``."""
        # Named once: every mention of the literal would be a copy in the plan.
        return _let(self.slots, lambda slots: F.transform(words, lambda word: self._fold(word, slots)))

    @staticmethod
    def _link(slots: Column, pair: Column) -> Column:
        """The link of a pair's first token."""
        # An entry without its pair is a rank; another pair's entry leaves more than any rank.
        one, two = (F.get(slots, at).bitwiseXOR(F.shiftleft(pair, 16)) for at in _slots(pair))
        return F.shiftright(pair, 16) + F.shiftleft(F.least(one, two, F.lit(NO_MERGE).cast("bigint")), 16)

    def _fold(self, word: Column, slots: Column) -> Column:
        token = lambda link: link.bitwiseAND(F.lit(0xFFFF))

        def merge(links: Column) -> Column:
            def at_place(i: Column) -> Column:
                # The link at i (from 1) and the next one become one token.
                joined = F.shiftright(F.get(links, i - 1), 16)
                before = F.shiftleft(token(F.get(links, i - 2)), 16) + joined
                after = F.shiftleft(joined, 16) + token(F.get(links, i + 1))
                return F.concat(
                    F.slice(links, F.lit(1), i - 2),
                    F.transform(F.array(before, after), lambda pair: Merges._link(slots, pair)),
                    F.slice(links, i + 2, F.size(links)),
                )

            return _let(F.array_position(links, F.array_min(links)).cast("int"), at_place)

        def step(links: Column, _: Column) -> Column:
            return F.when(F.array_min(links) < NO_MERGE << 16, merge(links)).otherwise(links)

        inner = lambda links: F.slice(links, F.lit(2), F.size(links) - 2)
        return F.aggregate(word, word, step, lambda links: F.transform(inner(links), lambda x: token(x).cast("int")))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Words(NamedTuple):
    """Ids of words. Those that begin with a space are listed without it, as
    ``cut`` leaves them, so that most parts of a text are found as they are."""

    spaced: dict[str, bytes]
    others: dict[str, bytes]

    def add(self, word: str, ids: bytes) -> None:
        if word[0] == " ":
            self.spaced[word[1:]] = ids
        else:
            self.others[word] = ids

    def get(self, word: str) -> bytes | None:
        return self.spaced.get(word[1:]) if word[0] == " " else self.others.get(word)


def common_words(docs: DataFrame, text: str, ranks: dict[bytes, int], merges: Merges) -> Words:
    """Ids of the words that occur ``COMMON`` times or more in about
    ``SAMPLE_DOCS`` documents, and of those that are tokens themselves."""
    one_in = max(1, docs.count() // SAMPLE_DOCS)
    content = docs.select(quoted(text).alias("text")).where("text IS NOT NULL")
    sample = content.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
    links = ByteLinks(ranks)

    def count(batches):
        find = regex.compile(PATTERN).findall

        def words_of(parts: Counter, words: Counter) -> Iterator[pa.RecordBatch]:
            for part, n in parts.items():
                for word in find(" " + part):
                    words[word] += n
            items = list(words.items())
            for at in range(0, len(items), 10_000):
                part = items[at : at + 10_000]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["word", "n"])

        words, parts = Counter(), Counter()
        for batch in few_rows(batches):
            for value in batch.column(0):
                first, *others = cut(value.as_py())
                words.update(find(first))
                parts.update(others)
            if len(parts) > KNOWN:
                yield from words_of(parts, words)
                words, parts = Counter(), Counter()
        yield from words_of(parts, words)

    def as_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), links.of(batch.column(0).to_pylist())], names=["word", "ids"])

    counted = sample.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    folded = (
        counted.where(F.col("n") >= COMMON)
        .select("word")
        .mapInArrow(as_bytes, "word string, ids array<bigint>")
        .select("word", F.get(merges.words(F.array("ids")), F.lit(0)).alias("ids"))
        .toArrow()
    )
    known, find = Words({}, {}), regex.compile(PATTERN).findall
    for word, ids in zip(folded["word"], folded["ids"]):
        known.add(word.as_py(), _packed(ids.as_py()))
    for token, rank in ranks.items():
        try:
            word = token.decode()
        except UnicodeDecodeError:
            continue
        if find(word) == [word]:  # else the pattern splits it
            known.add(word, _packed([rank]))
    return known


def _split_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str) -> DataFrame:
    """The ``keep`` columns, ``ids`` with marks for words still to be merged, and
    ``new``, the ids of these."""
    merges = Merges(ranks)
    known = docs.sparkSession.sparkContext.broadcast(common_words(docs, text, ranks, merges))
    links = ByteLinks(ranks)
    n = len(keep)

    def run(batches):
        find, words = regex.compile(PATTERN).findall, known.value
        get, spaced = words.get, words.spaced.get
        seen: dict[str, bytes] = {}  # parts after a space that have several words, all known

        def split(value: str) -> tuple[bytes, dict[str, int]]:
            first, *parts = cut(value)
            new: dict[str, int] = {}

            def marked(word: str) -> bytes:
                return get(word) or (NEW + new.setdefault(word, len(new))).to_bytes(4, "little")

            def encoded(part: str) -> bytes:
                words = find(" " + part)
                ids = b"".join(map(marked, words))
                if new.keys().isdisjoint(words):
                    seen[part] = ids
                return ids

            if len(seen) > KNOWN:
                seen.clear()
            ids = [spaced(part) or seen.get(part) or encoded(part) for part in parts]
            return b"".join([*map(marked, find(first)), *ids]), new

        for batch in few_rows(batches):
            rows = [split(value.as_py()) for value in batch.column(n)]
            words = links.of([word for _, new in rows for word in new])
            new = pa.ListArray.from_arrays(_offsets([len(new) for _, new in rows]), words)
            ids = pa.array([ids for ids, _ in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], ids, new], names=[*keep, "ids", "new"])

    data = docs.select(*[quoted(c) for c in keep], F.coalesce(quoted(text).cast("string"), F.lit("")))
    schema = StructType(
        [docs.schema[c] for c in keep] + [StructField("ids", BinaryType()), StructField("new", ArrayType(ArrayType(LongType())))]
    )
    parts = data.mapInArrow(run, schema)
    return parts.select(*[quoted(c) for c in keep], "ids", merges.words(F.col("new")).alias("new"))


def _complete(batches, n: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with ``n`` kept columns, the ids of all their rows with every word
    merged, and the places where each row's ids begin and the last one's end."""
    for batch in few_rows(batches):
        column, new = batch.column(n), batch.column(n + 1)
        ids = np.frombuffer(b"".join(column.to_pylist()), "<u4")
        edges = np.append(0, np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64) // 4))
        marks = np.flatnonzero(ids >= NEW)
        if len(marks):
            words = new.flatten()
            merged, sizes = words.flatten().to_numpy(), words.value_lengths().to_numpy().astype(np.int64)
            firsts = np.append(0, np.cumsum(new.value_lengths().to_numpy()))
            word = firsts[np.searchsorted(edges, marks, "right") - 1] + (ids[marks] - NEW)
            repeats = np.ones(len(ids), np.int64)
            repeats[marks] = size = sizes[word]
            places = np.append(0, np.cumsum(repeats))
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            ids = np.repeat(ids, repeats)
            ids[np.repeat(places[marks], size) + within] = merged[np.repeat((np.cumsum(sizes) - sizes)[word], size) + within]
            edges = places[edges]
        yield batch, ids, edges


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``ids``: the token ids of each whole text, as
    32-bit little-endian numbers. Control strings are ordinary text. NULL counts
    as empty and has no ids; repeated rows are encoded each."""
    n = len(keep)

    def fill(batches):
        for batch, ids, edges in _complete(batches, n):
            rows = [ids[start:end].tobytes() for start, end in pairwise(edges.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(rows, pa.binary())], names=[*keep, "ids"])

    schema = StructType([docs.schema[c] for c in keep] + [StructField("ids", BinaryType())])
    return _split_texts(docs, ranks, keep, text).mapInArrow(fill, schema)


class Pieces:
    """A piece of bytes for each id; rows of ids give their pieces joined."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pa.array(pieces, pa.large_binary())

    def join(self, ids: np.ndarray) -> memoryview:
        return self.join_rows(ids, np.array([0, len(ids)]))[0]

    def join_rows(self, ids: np.ndarray, edges: np.ndarray) -> list[memoryview]:
        """The joined pieces of each row, whose ids lie between two ``edges``."""
        if not len(ids):
            return [memoryview(b"")] * (len(edges) - 1)
        _, ends, data = self.pieces.take(pa.array(ids)).buffers()
        data = memoryview(data or b"")
        return [data[start:end] for start, end in pairwise(np.frombuffer(ends, "<i8")[edges].tolist())]


def token_pieces(ranks: dict[bytes, int]) -> Pieces:
    """What decodes ids: the bytes of each token."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Pieces(tokens)


def documents_tokens(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Every document encoded, and decoded again from its ids: number of tokens
    and digests of the ids (decimal, joined by blanks) and of the decoded bytes."""
    ranks = read_ranks(spark, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    split = _split_texts(table(spark, data_dir, "documents"), ranks, ["doc_id"], "text")
    shared = spark.sparkContext.broadcast(ranks)

    def digest(batches):
        tokens = token_pieces(shared.value)
        numbers = Pieces([b"%d " % i for i in range(len(tokens.pieces))])
        for batch, ids, edges in _complete(batches, 1):
            rows = [
                (n, hashlib.sha256(written[:-1]).hexdigest(), hashlib.sha256(decoded).hexdigest())
                for n, written, decoded in zip(np.diff(edges).tolist(), numbers.join_rows(ids, edges), tokens.join_rows(ids, edges))
            ]
            columns = zip(*rows) if rows else [()] * 3
            kinds = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return split.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
