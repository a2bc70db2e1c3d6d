"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents are tokenised and cut into whole windows and a rest. Which rests
share a window is decided on the histogram of their lengths, which has one
entry per length however many documents there are: combinations of a few
lengths that fill a window are enumerated, non-negative least squares tells how
often to repeat each so that the histogram is used up, and what rounding leaves
over is packed greedily, longest first. Every piece then looks up its place by
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm.texts import few_rows, not_among, quoted, stored, table
from stagehand.operators.numbering import number_rows

WINDOW = 4096
END_ID = 2
KNOWN_WORDS = 200_000  # words whose ids a task remembers
KNOWN_PARTS = 500_000  # and their parts, which take the tokenizer longer than putting a word together

_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """Token ids of whole texts as packed 32-bit numbers.

    The tokenizer drops white space and never joins what it separates, so texts
    are encoded word by word and the ids of known words are reused.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}
        self.letters = _byte_letters()

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > KNOWN_WORDS:
                self.known = {"": b""}
            ids = [self._word(word) if found is None else found for word, found in zip(words, ids)]
        return b"".join(ids)

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            if simple := _SIMPLE.fullmatch(word):
                found = self._part(simple[1].lower()) + self._part(simple[2])
            else:
                found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            self.known[word] = found
        return found

    def _part(self, part: str) -> bytes:
        """Ids of one run of letters or of marks: what the vocabulary's model
        gets after the tokenizer has split a word."""
        found = self.parts.get(part)
        if found is None:
            if len(self.parts) > KNOWN_PARTS:
                self.parts = {"": b""}
            written = "".join([self.letters[b] for b in part.encode()])
            tokens = self.tokenizer.model.tokenize(written)
            self.parts[part] = found = np.array([t.id for t in tokens], "<u4").tobytes()
        return found


def cut_pieces(
    docs: DataFrame, keep: list[str], text: str, encoder: Callable[[], Encoder], window: int = WINDOW, ids: bool = False
) -> DataFrame:
    """A row for each window-long piece of a document and for its rest: the
    ``keep`` columns, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and,
    if wanted, ``ids`` (32-bit little-endian)."""
    data = docs.select(*[quoted(c) for c in keep], F.coalesce(quoted(text).cast("string"), F.lit("")))
    names = ["start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * ids
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in names])
    n_kept, last = len(keep), np.array([END_ID], "<u4").tobytes()

    def run(batches):
        tokens = encoder()
        for batch in few_rows(batches):
            rows, source = [], []
            for i, value in enumerate(batch.column(n_kept)):
                packed = tokens.encode(value.as_py()) + last
                total = len(packed) // 4
                for start in range(0, total, window):
                    piece = packed[4 * start : 4 * (start + window)]
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total, *[piece] * ids))
                    source.append(i)
            columns = list(zip(*rows)) if rows else [()] * len(names)
            at = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).take(at) for i in range(n_kept)]
                + [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)],
                names=[*keep, *names],
            )

    return data.mapInArrow(run, schema)


class Pattern(NamedTuple):
    lengths: tuple[tuple[int, int], ...]  # length and how many pieces of it
    repeats: int


def _combinations(counts: np.ndarray, window: int, depth: int = 6, seconds: int = 12) -> list[dict[int, int]]:
    """Combinations of up to ``depth`` occurring lengths that fill a window.

    Each length is joined with a spread of others, each pair then with the
    longest that still fit; those that leave a gap are not taken.
    """
    lengths = np.flatnonzero(counts)
    longest = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))
    share = np.cumsum(counts[lengths]) / counts.sum()
    spread = np.unique(lengths[np.searchsorted(share, (np.arange(seconds) + 0.5) / seconds)])
    found = {}
    for first in lengths:
        for second in (0, *spread):
            chosen = [int(first)] + [int(second)] * bool(second > 0)
            gap = window - sum(chosen)
            while gap > 0 and len(chosen) < depth and longest[gap]:
                chosen.append(int(longest[gap]))
                gap -= chosen[-1]
            if gap == 0:
                found[tuple(sorted(chosen))] = None
    return [{n: combination.count(n) for n in combination} for combination in found]


def nonnegative_least_squares(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, n: int, steps: int = 400
) -> np.ndarray:
    """x >= 0 that brings the sparse matrix times x close to ``target``, by
    projected gradient steps with momentum."""
    norm = np.bincount(rows, values * np.bincount(columns, values, n)[columns], len(target)).max()
    x = ahead = np.zeros(n)
    pace = 1.0
    for _ in range(steps):
        miss = np.bincount(rows, values * ahead[columns], len(target)) - target
        now = np.maximum(ahead - np.bincount(columns, values * miss[rows], n) / norm, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = now + (pace - 1) / faster * (now - x), now, faster
    return x


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> list[Pattern]:
    """Patterns that use up ``counts`` (pieces by length, up to ``window``)."""
    left, plan = counts.astype(np.int64).copy(), []

    def take(lengths: dict[int, int], most: int) -> None:
        repeats = min(most, *(int(left[n]) // k for n, k in lengths.items()))
        if repeats > 0:
            plan.append(Pattern(tuple(sorted(lengths.items(), reverse=True)), repeats))
            for n, k in lengths.items():
                left[n] -= k * repeats

    if left[window]:
        take({window: 1}, int(left[window]))
    if left.any() and (filling := _combinations(left, window)):
        entries = [(n, i, k) for i, lengths in enumerate(filling) for n, k in lengths.items()]
        rows, columns, values = (np.array(c) for c in zip(*entries))
        wanted = nonnegative_least_squares(rows, columns, values.astype(float), left.astype(float), len(filling))
        for i in np.argsort(-wanted, kind="stable"):
            take(filling[i], int(round(wanted[i])))
    while left.any():
        # The longest piece, then always the longest that still fits.
        gap, lengths = window, {}
        while gap > 0:
            fits = np.flatnonzero(left[: gap + 1])[::-1]
            chosen = next((int(n) for n in fits if lengths.get(int(n), 0) < left[n]), 0)
            if not chosen:
                break
            fitting = min(gap // chosen, int(left[chosen]) - lengths.get(chosen, 0))
            lengths[chosen] = lengths.get(chosen, 0) + fitting
            gap -= chosen * fitting
        take(lengths, int(left.max()))
    return plan


def _places(plan: list[Pattern], window: int) -> np.ndarray:
    """Rows of first piece (length and number in one key), sequence, offset and
    pieces per sequence, by key."""
    rows, sequence, used = [], 0, np.zeros(window + 1, np.int64)
    for lengths, repeats in plan:
        offset = 0
        for n, k in lengths:
            rows.append((n << 48 | int(used[n]), sequence, offset, k))
            used[n] += k * repeats
            offset += n * k
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``window``) with ``sequence_id``
    and ``offset``. Sequences are numbered from 0 and filled without gaps."""
    numbered = number_rows(pieces, ["length"], column="number")
    counts = np.zeros(window + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    places, before = _places(plan_windows(counts, window), window), np.cumsum(counts) - counts

    def run(batches):
        for batch in batches:
            number = batch.column(len(batch.columns) - 1).to_numpy()
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            own = number - 1 - before[length]
            key, sequence, offset, k = places[np.searchsorted(places[:, 0], length << 48 | own, "right") - 1].T
            at = own - (key & ((1 << 48) - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + at // k), pa.array(offset + at % k * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    kept = numbered.select(*pieces.columns, "number")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return kept.mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text", window: int = WINDOW, ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` with the vocabulary file ``tokenizer``, end each document
    with ``END_ID``, and pack all tokens. A row per piece: ``keep``, ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens``, ``ids`` if wanted,
    ``sequence_id`` and ``offset``, which replace kept columns of the same name.
    NULL and empty texts are their end alone;
    repeated rows are packed each; an empty table gives an empty result.
    A sequence that isn't full is padded unless its length is a power of two."""
    keep = not_among(keep, ["start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset", "number"])
    # Stored, since numbering reads its rows twice and tokenising is the costly part.
    return pack(stored(cut_pieces(docs, keep, text, lambda: Encoder(tokenizer), window, ids)), window)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), default_tokenizer(), ["doc_id"])


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
