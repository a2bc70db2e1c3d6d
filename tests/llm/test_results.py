"""The columns of the documents' reports against plain Python over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from stagehand.llm import licenses, secrets, simhash

WORDS = "under the mit license apache version 2 cc by nc Ünder THE x".split()
CREDENTIALS = ['password = "abc123"', "API-key: x", "token:short", "apikey='Abcdef12'", "AKIA" + "Q7" * 8, "AKIAQ7", "0a" * 12, "é" + "f" * 30]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of licence words and of credentials made up for this test, near copies among them."""
    chance = random.Random(5)
    texts = [None, "", " \n", "one", "one two three"]
    texts += [" ".join(chance.choices(WORDS, k=chance.randint(1, 300))) for _ in range(60)]
    texts += [" ".join(chance.choices(CREDENTIALS + WORDS, k=40)) for _ in range(60)]
    long = [f"w{chance.randint(0, 9999)}" for _ in range(3000)]
    texts += [" ".join(long[:i] + ["changed"] + long[i:]) for i in range(0, 3000, 300)]
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path, {i: t or "" for i, t in rows}


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_licence_columns(spark, folder):
    path, texts = folder
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    rows = licenses.documents_licenses(spark, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(texts[r.doc_id]))
        places = [(i, label) for i in range(len(words)) for label, p in phrases.items() if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_secret_columns(spark, folder):
    path, texts = folder
    name = r"(?:password|passwd|secret|token|api_?key)"
    kinds = {
        "assign": (rf"(?ai:{name})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    rows = secrets.documents_secrets(spark, path).collect()
    assert len(rows) == len(texts) and sum(r.n_assign * r.n_access * r.n_hex for r in rows)
    for r in rows:
        found = []
        for order, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, texts[r.doc_id]) if len(m[group]) >= least]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(o == k for _, o, _ in found) for k in range(3))
        spans = [span for *_, span in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(","))


def test_near_duplicate_columns(spark, folder):
    path, texts = folder
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    changed = True
    while changed:
        before = dict(component)
        for i, x in prints.items():
            component[i] = min(component[j] for j, y in prints.items() if (x ^ y).bit_count() <= 4)
        changed = before != component
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.documents_near_duplicates(spark, path).collect()}
    assert got == {i: (f"{x:016x}", component[i]) for i, x in prints.items()}
    assert len(set(component.values())) < len(component) - 5
