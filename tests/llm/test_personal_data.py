"""Personal data against plain patterns and planted disguises. All people and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from stagehand.llm.boosting import fit_trees
from stagehand.llm.personal_data import KINDS, checked_spans, documents_personal_data, find_personal_data, fit_judge, luhn, redact_personal_data

SCHEMA = "doc_id long, text string, spans string, score int"


def plain(text: str) -> list[tuple[int, int, str]]:
    """The patterns as they are stated, one match after the other."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(*m.span(), kind) for kind, (pattern, right) in rules.items() for m in re.finditer(pattern, text) if right(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_checked_spans_match_plain_patterns():
    chance = random.Random(3)
    parts = ["a.b", "@", "x-y", ".com", ".", " ", "-", "+1", "(743)", "555", "1.2.3", "4111 1111 1111 1111", "300.1.1.1", "é", "%", "0", "\n", "5"]
    for _ in range(5000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 14)))
        assert [tuple(s) for s in checked_spans(text)] == plain(text), text


def test_check_digits():
    assert luhn("4111111111111111") and luhn("79927398713") and not luhn("4111111111111112")


def test_long_words_take_no_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "a@" * 500_000, "+1" + " " * 3_000_000):
        assert checked_spans(text) == []


def test_trees_learn_what_a_line_cannot():
    rows = np.random.default_rng(4).random((2000, 3)).round(2)
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    trees = fit_trees(rows[:1000], labels[:1000])
    assert np.mean([(trees.score(row) > 0.5) == label for row, label in zip(rows[1000:], labels[1000:])]) > 0.95
    assert fit_trees(np.zeros((0, 0)), np.zeros(0)).score([]) == 0.5


@pytest.fixture(scope="module")
def letters(spark) -> list[tuple]:
    """Usual forms to learn from, among numbers that are nothing of the kind."""
    chance = random.Random(8)
    n = lambda k: "".join(chance.choices("0123456789", k=k))
    rows = []
    for i in range(1500):
        about = [f"call me +1 ({n(3)}) 555-{n(4)} today", f"write to bo{n(2)}@mail{n(1)}.example.org soon", f"order {n(9)} of 2024-03-{n(2)} was late",
                 f"version 7.{n(1)}.{n(1)}.{n(3)}.{n(2)} is out", f"the file has {n(12)} bytes", "nothing to see at the end. Then it went on"][i % 6]
        rows.append((i, f"Line {i}: {about}, as agreed.", None, None))
    return rows


def test_disguised_data_is_found(spark, letters):
    judge = fit_judge(spark.createDataFrame(letters, SCHEMA))
    hidden = {
        "phone": "Please call me (743) 555-0199 today, as agreed.",
        "email": "Please write to bo17 at mail3 dot example dot org soon, as agreed.",
    }
    clean = ["order 123456789 of 2024-03-11 was late, as agreed.", "We met at noon. Then we left.", "", None]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate([*hidden.values(), *clean])], SCHEMA)
    found = {row.doc_id: row.spans for row in find_personal_data(docs, judge, ["doc_id"]).collect()}
    for i, (kind, text) in enumerate(hidden.items()):
        assert [(s.kind, s.score > 0.5) for s in found[i]] == [(kind, True)], text
    assert [found[i] for i in range(2, 6)] == [[]] * 4
    texts = [row.text for row in redact_personal_data(docs, judge).orderBy("doc_id").collect()]
    assert texts[0] == "Please call me [phone] today, as agreed." and texts[2:] == clean


def test_query_columns(spark, letters, tmp_path):
    rows = letters[:300] + [letters[0], (7, None, None, None), (8, "", None, None), (9, "é 10.0.0.1 " * 20_000, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = documents_personal_data(spark, str(tmp_path)).collect()
    written = lambda text: ",".join(f"{kind}:{start}:{end}" for start, end, kind in plain(text or ""))
    want = [
        (i, *[sum(s[2] == kind for s in plain(text or "")) for kind in KINDS], hashlib.sha256(written(text).encode()).hexdigest())
        for i, text, *_ in rows
    ]
    assert sorted(tuple(row)[:6] for row in got) == sorted(want)
    for row in got:
        assert row.n_email + row.n_ip + row.n_card + row.n_phone <= len(row.spans.split(",")) if row.spans else True


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    judge = fit_judge(none)
    assert judge.cutoffs == {} and find_personal_data(none, judge, ["doc_id"]).collect() == []
