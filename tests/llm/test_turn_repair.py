"""Repair of conversations, against an exhaustive search of edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from stagehand.llm.turn_repair import cheapest_edits, kind_of, repair_digests, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
SPACE = " \t\n\x0b\x0c\r"


def searched(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cheapest edits by trying all of them, dearer and later ones last."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if fault != 2:
                heapq.heappush(queue, (cost + 5 * fault, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + 5 * fault, audit + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_first_in_order():
    kinds = list(itertools.product("suax", range(3)))
    cases = [list(case) for n in range(3) for case in itertools.product(kinds, repeat=n)]
    chance = random.Random(5)
    cases += [chance.choices(kinds, k=chance.randint(3, 7)) for _ in range(400)]
    for case in cases:
        assert cheapest_edits(bytes(kind_of(*turn) for turn in case)) == searched(case), case


def test_a_long_conversation_is_split_until_it_is_solved():
    cost, audit = cheapest_edits(bytes([kind_of("u", 0), kind_of("a", 0)] * 50_000 + [kind_of("s", 0)] * 3))
    assert (cost, audit) == (4, "K" * 100_000 + "DRR")


def expected_row(turns: list[tuple]) -> tuple:
    """Faults, edits and digest of one conversation, one turn after the other."""
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(SPACE)
        faults.append(3 if not said else 2 if (role, text) in seen else 1 if said[-1] not in ".!?" else 0)
        seen.add((role, text))
    initials = [role[:1] or "x" for _, role, _ in turns]
    cost, audit = searched([(i, min(f, 2)) for i, f in zip(initials, faults)])
    out, rows = [], iter(turns)
    for edit in audit:
        following = "assistant" if out and out[-1].startswith("u") else "user"
        if edit == "I":
            out.append(f"{following}:")
            continue
        _, role, text = next(rows)
        if edit != "D":
            out.append(f"{following if edit == 'R' else role}:{text}")
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    return (gaps, faults.count(3), faults.count(2), faults.count(1), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    chance = random.Random(11)
    texts = ["Ja.", "Wie geht es?", "cut off", "", " \n", "Ünïcode!", "Ja.", "long " * 400 + "."]
    made = {
        conv: [(turn, chance.choice(["system", "user", "assistant", "assistant", "tool", ""]), chance.choice(texts))
               for turn in sorted(chance.sample(range(12), chance.randint(1, 6)))]
        for conv in range(40)
    }
    made[None] = [(None, "user", "No number and no id.")]
    made[99] = [(3, "user", "Again."), (3, "user", "Again."), (4, "assistant", "Once.")]
    return made


def test_faults_edits_and_digests(spark, conversations):
    rows = [(conv, turn, role or None, text or None, "a column of the same name") for conv, turns in conversations.items() for turn, role, text in turns]
    random.Random(2).shuffle(rows)
    expected = spark.createDataFrame([(conv,) for conv in [*conversations, 500]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in repair_digests(spark.createDataFrame(rows, SCHEMA), expected).collect()}
    assert found.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {conv: expected_row(turns) for conv, turns in conversations.items()}


def test_repaired_turns_alternate(spark, conversations):
    rows = [(conv, *turn, "") for conv, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repaired_turns(turns, repair_plans(turns)).collect()
    assert len([row for row in repaired if row.edit != "I"]) == len(rows)
    for conv in conversations:
        kept = sorted((row.place, row.role) for row in repaired if row.conv_id == conv and row.place is not None)
        assert [place for place, _ in kept] == list(range(len(kept)))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role in kept))


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_digests(none, none).collect() == []
    assert repair_plans(none).columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
