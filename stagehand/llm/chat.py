"""Chat formatting with a grammar round trip.

A turn is written as

    <|im_start|>ROLE
    TEXT<|im_end|>

A rendered turn is read again by a deterministic parser and compared with its
source. Control strings mark turns and nothing else: where a text holds one, the
parser finds another turn or none. The text is then escaped and rendered again
until both are identical, so that a tokenizer meets control strings only where the
template puts them. Escaping puts a backslash into each ``<|`` (and one more into each ``<\\|``), so it can
be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stagehand.llm.texts import quoted

START, END = "<|im_start|>", "<|im_end|>"
TRAINED = "assistant"  # the role whose texts are under the loss mask

_OPEN = re.compile(r"<(\\*)\|")
_OPENED = re.compile(r"<\\(\\*)\|")
_ESCAPED = re.compile(r"\\(.)", re.S)


class Turn(NamedTuple):
    role: str
    text: str
    start: int  # of the text as written
    end: int


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _OPENED.sub(r"<\1|", text)


def _write_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> Iterator[Turn]:
    """The turns of a formatted text; ValueError where it breaks the grammar."""
    at = 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, line + 1)
        if not formatted.startswith(START, at) or line < 0 or end < 0 or not formatted.startswith("\n", end + len(END)):
            raise ValueError(f"no turn at character {at}")
        if START in formatted[at + len(START) : end]:
            raise ValueError(f"a turn within the one at character {at}")
        yield Turn(_read_role(formatted[at + len(START) : line]), unescape(formatted[line + 1 : end]), line + 1, end)
        at = end + len(END) + 1


def _reads_as(formatted: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, escaped as far as it takes to be read back identically."""
    head, content = START + _write_role(role) + "\n", text
    if not _reads_as(f"{head}{content}{END}\n", role, text):
        content = escape(text)
        if not _reads_as(f"{head}{content}{END}\n", role, text):
            raise ValueError("a turn can't be read back from its formatted text")
    return f"{head}{content}{END}\n"


def format_turns(turns: DataFrame, keep: list[str], role: str = "role", text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``formatted``, each turn's part of its
    conversation's text, and ``loss_start`` and ``loss_end``, the characters of
    it that are trained on (NULL but for the assistant). The parts of a
    conversation, joined in order, are its formatted text. A NULL role or text
    counts as empty."""
    blank = lambda c: F.coalesce(quoted(c).cast("string"), F.lit(""))
    data = turns.select(*[quoted(c) for c in keep], blank(role), blank(text))
    added = [
        StructField("formatted", StringType()),
        StructField("loss_start", LongType()),
        StructField("loss_end", LongType()),
    ]
    schema, n = StructType([turns.schema[c] for c in keep] + added), len(keep)

    def run(batches):
        for batch in batches:
            parts, starts, ends = [], [], []
            for said_by, said in zip(batch.column(n), batch.column(n + 1)):
                parts.append(part := render(said_by.as_py(), said.as_py()))
                (turn,) = parse(part)
                starts.append(turn.start if turn.role == TRAINED else None)
                ends.append(turn.end if turn.role == TRAINED else None)
            columns = [pa.array(parts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *columns], names=schema.names)

    return data.mapInArrow(run, schema)


class _Reader:
    """Digests of one conversation, read part by part from its formatted text."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def read(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for turn in parse(formatted):
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "surrogatepass"))
            self.n_turns += 1
        if loss_start is not None:
            trained = unescape(formatted[loss_start:loss_end])
            self.loss.update(trained.encode("utf-8", "surrogatepass"))
            self.loss_chars += len(trained)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Format conversations and read them back from what was written.

    One row per conversation: its id, ``n_turns``, ``turns_sha256`` (of each
    role and text on lines of their own), ``loss_chars`` and ``loss_sha256``
    (of all text under the loss mask) and ``formatted_chars``. Turns are
    ordered by ``turn``, NULL first, those with the same number by what they
    say; repeated rows are turns of their own. Rows with a NULL id are one
    conversation. A conversation is streamed through its task turn by turn, so
    a long one needs time, not memory.
    """
    parts = (
        format_turns(turns, [conv_id, turn])
        .select(quoted(conv_id).alias("conv"), quoted(turn).alias("turn"), "formatted", "loss_start", "loss_end")
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "formatted")
        .select("conv", "formatted", "loss_start", "loss_end")
    )
    schema = StructType(
        [
            StructField(conv_id, turns.schema[conv_id].dataType),
            StructField("n_turns", LongType()),
            StructField("turns_sha256", StringType()),
            StructField("loss_chars", LongType()),
            StructField("loss_sha256", StringType()),
            StructField("formatted_chars", LongType()),
        ]
    )

    def run(batches):
        current, reader = None, None
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if reader is None or row[0] != current:
                    if reader is not None:
                        done.append((current, *reader.row()))
                    current, reader = row[0], _Reader()
                reader.read(*row[1:])
            yield _table(done, batch)
        if reader is not None:
            yield _table([(current, *reader.row())], batch)

    def _table(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [batch.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

    return parts.mapInArrow(run, schema)
