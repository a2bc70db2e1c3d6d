"""Repair of conversations whose turns were lost, repeated, cut short or mislabelled.

A conversation is sound if its roles follow the pattern: a system turn at
most, at its start, then pairs of a user and an assistant turn. Four edits bring
a damaged one into that form:

* ``K`` keep a turn, at no cost,
* ``R`` give it the role of the user or the assistant, 1,
* ``D`` delete it, 2; blank and repeated turns have to go,
* ``I`` insert an empty turn of the user or the assistant, 5.

A turn that was cut short costs 5 more unless it is deleted. The cheapest edits
are found by Hirschberg's divide and conquer. What was said so far leaves four
states: nothing, a system turn, a user turn last, an assistant turn last. The
costs of reaching each state from the front meet the costs of finishing from it
in the middle of the conversation; the cheapest crossing splits it in two, and
the halves are solved alike. Among edits of equal cost those that read first in
ASCII order win.

For this a task holds one byte for each turn of a conversation, no more than the
edits that it returns. Texts are only digested, and later streamed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stagehand.llm.texts import quoted
from stagehand.runtime import materialize

KEEP, RELABEL, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
CUT_SHORT_COST = 5
NEXT_ROLE = {"u": "assistant"}  # after a user turn; after anything else the user speaks

# States by what was said last, and where each role's turn leads.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
TURNS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Inserted turns that complete a conversation from each state.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# A state this much dearer than another can't be on a cheapest way on: deleting a
# system turn and inserting two turns leads from the cheaper one to the same end.
SLACK = COSTS[DELETE] + 2 * COSTS[INSERT]

INITIALS = "sua-"  # "-" is any other role
SOUND, CUT_SHORT, SPOILT = range(3)


def kind_of(initial: str, fault: int) -> int:
    """A turn as one number: all that the choice of edits depends on."""
    return 3 * (INITIALS.find(initial or "-") % 4) + fault


@cache
def turn_edits(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that take a turn from one state to another: cost and letters.
    Turns may be inserted before it."""
    initial, fault = INITIALS[kind // 3], kind % 3
    extra = CUT_SHORT_COST if fault == CUT_SHORT else 0
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, inserted = start, ""
        while state is not None and len(inserted) <= 2:
            ways = [(COSTS[DELETE], DELETE, state)]
            if fault != SPOILT:
                ways += [(COSTS[KEEP] + extra, KEEP, TURNS.get((state, initial)))]
                ways += [(COSTS[RELABEL] + extra, RELABEL, TURNS.get((state, role))) for role in "ua"]
            for cost, letter, end in ways:
                if end is not None:
                    found = (cost + COSTS[INSERT] * len(inserted), inserted + letter)
                    best[start, end] = min(best.get((start, end), found), found)
            state, inserted = TURNS.get((state, "u"), TURNS.get((state, "a"))), inserted + INSERT
    return best


@cache
def forward(costs: tuple, kind: int, last: int) -> tuple:
    """Cost and rank of each state after one more turn; None where it can't be.

    Costs are relative to the cheapest. Ranks order the states' letters so far:
    those of two states never begin alike, so the earlier difference decides.
    States beyond ``last`` are left out.
    """
    best: dict[int, tuple] = {}
    for (start, end), (cost, letters) in turn_edits(kind).items():
        if costs[start] is not None and end <= last:
            found = (costs[start][0] + cost, costs[start][1], letters)
            best[end] = min(best.get(end, found), found)
    least = min(cost for cost, *_ in best.values())
    order = sorted(found[1:] for found in best.values())
    return tuple(
        (best[state][0] - least, order.index(best[state][1:])) if state in best and best[state][0] <= least + SLACK else None
        for state in range(4)
    )


@cache
def backward(costs: tuple, kind: int) -> tuple:
    """Cost of finishing from each state before one more turn, relative to the cheapest."""
    best: list[int | None] = [None] * 4
    for (start, end), (cost, _) in turn_edits(kind).items():
        if costs[end] is not None and (best[start] is None or cost + costs[end] < best[start]):
            best[start] = cost + costs[end]
    least = min(cost for cost in best if cost is not None)
    return tuple(None if cost is None else cost - least for cost in best)


def _reach(kinds: bytes, start: int, last: int) -> tuple:
    costs = tuple((0, 0) if state == start else None for state in range(4))
    for kind in kinds:
        costs = forward(costs, kind, last)
    return costs


def _cheapest(reached: tuple, rest: dict[int, int] | tuple) -> int:
    ways = [(at[0] + rest[state], at[1], state) for state, at in enumerate(reached) if at and rest[state] is not None]
    return min(ways)[2]


def _between(kinds: bytes, start: int, end: int) -> Iterator[tuple[int, str]]:
    """Cost and letters for each turn on the way from ``start`` to ``end``."""
    if len(kinds) == 1:
        yield turn_edits(kinds[0])[start, end]
        return
    middle = len(kinds) // 2
    rest = tuple(0 if state == end else None for state in range(4))
    for kind in reversed(kinds[middle:]):
        rest = backward(rest, kind)
    crossing = _cheapest(_reach(kinds[:middle], start, end if end < USER else ASSISTANT), rest)
    yield from _between(kinds[:middle], start, crossing)
    yield from _between(kinds[middle:], crossing, end)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation."""
    if not kinds:
        return 0, ""
    end = _cheapest(_reach(kinds, NOTHING, ASSISTANT), {state: COSTS[INSERT] * n for state, n in MISSING.items()})
    costs, letters = zip(*_between(kinds, NOTHING, end))
    return sum(costs) + COSTS[INSERT] * MISSING[end], "".join(letters) + INSERT * MISSING[end]


_SPACE = " \t\n\x0b\x0c\r"
_SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _ordered_by(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> list[Column]:
    """Conversation, turn, role, text and a digest of what was said. The digest
    puts turns with the same number in an order of their own."""
    blank = lambda c: F.coalesce(quoted(c).cast("string"), F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(blank(role)), F.lit(":"), blank(role), blank(text)), 256))
    return [quoted(conv_id).alias("conv"), quoted(turn).alias("turn"), blank(role).alias("role"), blank(text).alias("text"), said.alias("said")]


class _Conversation:
    """Faults of one conversation, counted turn by turn."""

    def __init__(self) -> None:
        self.kinds = bytearray()
        self.counts = [0, 0, 0]  # blank, duplicate, truncated
        self.illegal = self.distinct = 0
        self.first = self.turn = self.said = None

    def add(self, turn: int | None, said: bytes, initial: str, blank: bool, cut_short: bool, repeated: bool) -> None:
        again = self.kinds and turn == self.turn and said == self.said
        fault = 0 if blank else 1 if repeated or again else 2 if cut_short else None
        if fault is not None:
            self.counts[fault] += 1
        kind = kind_of(initial, SOUND if fault is None else CUT_SHORT if fault == 2 else SPOILT)
        if self.kinds and INITIALS[self.kinds[-1] // 3] + INITIALS[kind // 3] not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.turn:
            self.distinct += 1
            self.first = turn if self.first is None else self.first
        self.kinds.append(kind)
        self.turn, self.said = turn, said

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.distinct
        return gaps, *self.counts, self.illegal, *cheapest_edits(bytes(self.kinds))


def repair_plans(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, the faults found and the edits that repair it.

    Each turn counts by its first fault: ``blank`` (nothing but white space),
    ``duplicate`` (role and text were there before) or ``truncated`` (the end is
    no full stop, exclamation or question mark). ``gaps`` are numbers missing
    between the first and the last turn, ``illegal`` neighbouring roles that may
    not follow each other, ``cost`` and ``audit`` the cheapest edits, a letter each.

    A NULL role or text counts as empty; turns without a number come first, and
    rows without an id are one conversation. Whether something was said before is
    looked up by digest, so a turn repeated all over a long conversation is spread
    over tasks.
    """
    columns = _ordered_by(turns, conv_id, turn, role, text)
    rows = turns.select(*columns).select(
        "conv", "turn", "said",
        F.substring("role", 1, 1).alias("initial"),
        (F.rtrim("text", F.lit(_SPACE)) == "").alias("blank"),
        (~F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)).isin(".", "!", "?")).alias("cut_short"),
    )
    # A struct keeps NULL as the smallest number.
    first = rows.groupBy("conv", "said").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(F.col("conv").alias("c"), F.col("said").alias("s"), F.col("first.turn").alias("first"))
    marked = (
        rows.join(first, F.col("conv").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")))
        .select("conv", "turn", "said", "initial", "blank", "cut_short", (~F.col("turn").eqNullSafe(F.col("first"))).alias("repeated"))
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "said")
    )
    schema = StructType(
        [StructField(conv_id, turns.schema[conv_id].dataType)]
        + [StructField(name, LongType()) for name in _SUMMARY]
        + [StructField("audit", StringType())]
    )

    def run(batches):
        current, found = None, None
        for batch in batches:
            done = []
            for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if found is None or conv != current:
                    if found is not None:
                        done.append((current, *found.row()))
                    current, found = conv, _Conversation()
                found.add(*row)
            yield _batch(done, schema.names, batch.schema.types[0])
        if found is not None:
            yield _batch([(current, *found.row())], schema.names, batch.schema.types[0])

    return marked.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type] + [pa.string() if name in ("audit", "edit", "role", "text", "repaired_sha256") else pa.int64() for name in names[1:]]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _edited(batches) -> Iterator[tuple | None]:
    """Conversation, edit, role and text of each turn, deleted ones too; None
    where a batch ends. A conversation's edits come before its turns."""
    conv, edits, last = None, iter(()), ""

    def inserted() -> tuple:
        nonlocal last
        role = NEXT_ROLE.get(last, "user")
        last = role[0]
        return conv, INSERT, role, ""

    for batch in batches:
        for new, is_turn, role, text in zip(*batch.columns):
            if not is_turn.as_py():
                for _ in edits:  # turns missing at the end of the conversation before
                    yield inserted()
                conv, edits, last = new.as_py(), iter(text.as_py()), ""
                continue
            while (edit := next(edits)) == INSERT:
                yield inserted()
            said_by = NEXT_ROLE.get(last, "user") if edit == RELABEL else role.as_py()
            last = last if edit == DELETE else said_by[:1]
            yield conv, edit, said_by, text.as_py()
        yield None
    for _ in edits:
        yield inserted()
    yield None


def _with_plans(turns: DataFrame, plans: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's edits, then its turns in order, in one partition."""
    said = turns.select(*_ordered_by(turns, conv_id, turn, role, text), F.lit(True).alias("is_turn"))
    nothing = lambda name: F.lit(None).cast(said.schema[name].dataType).alias(name)
    edits = plans.select(
        quoted(conv_id).alias("conv"), nothing("turn"), nothing("role"), F.col("audit").alias("text"), nothing("said"),
        F.lit(False).alias("is_turn"),
    )
    return (
        said.unionByName(edits)
        .repartition("conv")
        .sortWithinPartitions("conv", "is_turn", "turn", "said")
        .select("conv", "is_turn", "role", "text")
    )


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns after the edits of :func:`repair_plans`: conversation, ``place``
    (from 0; NULL for a deleted turn), ``edit``, ``role`` and ``text``."""
    schema = StructType(
        [StructField(conv_id, turns.schema[conv_id].dataType), StructField("place", LongType())]
        + [StructField(name, StringType()) for name in ("edit", "role", "text")]
    )
    id_type = _id_type(turns, conv_id)

    def run(batches):
        done, current, place = [], object(), 0
        for row in _edited(batches):
            if row is None:
                yield _batch(done, schema.names, id_type)
                done = []
                continue
            conv, edit, said_by, said = row
            if conv != current:
                current, place = conv, 0
            done.append((conv, None if edit == DELETE else place, edit, said_by, said))
            place += edit != DELETE

    return _with_plans(turns, plans, conv_id, turn, role, text).mapInArrow(run, schema)


def _id_type(turns: DataFrame, conv_id: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(turns.schema[conv_id].dataType)


def repair_digests(
    turns: DataFrame, expected: DataFrame | None = None,
    conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """The plan of each conversation and ``repaired_sha256``, a digest of what it
    becomes: lines of ``role:text``, joined by line breaks.

    A conversation of ``expected`` (a frame with its id) that has no turn left
    gets zeros, no edits and the digest of an empty text.
    """
    plans = materialize(repair_plans(turns, conv_id, turn, role, text))
    schema = StructType([StructField(conv_id, turns.schema[conv_id].dataType), StructField("repaired_sha256", StringType())])
    id_type = _id_type(turns, conv_id)

    def run(batches):
        done, current, digest, started = [], None, None, False
        for row in _edited(batches):
            if row is None:
                yield _batch(done, schema.names, id_type)
                done = []
                continue
            conv, edit, said_by, said = row
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, started = conv, hashlib.sha256(), False
            if edit != DELETE:
                digest.update(f"{chr(10) if started else ''}{said_by}:{said}".encode("utf-8", "surrogatepass"))
                started = True
        if digest is not None:
            yield _batch([(current, digest.hexdigest())], schema.names, id_type)

    digests = _with_plans(turns, plans, conv_id, turn, role, text).mapInArrow(run, schema)
    same = lambda a, b: a[conv_id].eqNullSafe(b[conv_id])
    found = plans.join(digests, same(plans, digests)).select(*[plans[c] for c in plans.columns], "repaired_sha256")
    if expected is None:
        return found
    ids = expected.select(quoted(conv_id)).distinct()
    empty = {name: F.lit(0) for name in _SUMMARY} | {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(found, same(ids, found), "left").select(
        ids[conv_id], *[F.coalesce(found[name], default).alias(name) for name, default in empty.items()]
    )
