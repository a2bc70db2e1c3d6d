"""Merkle manifests against one built in plain Python. All documents are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest

from stagehand.llm.merkle import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, text_now string, leaf string, path int"


def digest(values) -> str:
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes``, and for each the digests before and after it on every level."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                siblings = "".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)
                for leaf in members[at]:
                    ways[leaf].append(siblings)
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [sha256("".join(nodes[at] for at in run).encode()).hexdigest() for run in runs]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grown([digest(row[:5]) for row in sources[s]]) for s in order]
    root, tops = grown([subroot for subroot, _ in trees])
    found = []
    for source, (subroot, ways), top in zip(order, trees, tops):
        for row, way in zip(sources[source], ways):
            folded = digest([*row[:4], row[5]])
            for before, after in way + top:
                folded = sha256((before + folded + after).encode()).hexdigest()
            proof = sha256("".join(a + b for a, b in way + top).encode()).hexdigest()
            found.append((row[0], digest(row[:5]), subroot, root, proof, folded, folded == root))
    return found


def documents(sizes: dict[str | None, int]) -> list[tuple]:
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = (len(rows) * 7919 + 13) % 100_003
            text = [f"Täxt {i}", "", None, "a:1:-"][i % 4]
            rows.append((i, source, None if i % 5 else "de", i % 3 or None, text, text and (text.lower() if i % 2 else text), "extra", 1))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {"only": 16},
        {"only": 17},
        {"b": 1, "a": 300, None: 2, "é": 16, "": 33},
        {f"s{i}": 1 + 20 * (i == 7) for i in range(20)},
        {f"s{i}": 1 for i in range(18)},
    ],
    ids=["one row", "one run", "a run of one", "uneven sources", "one larger source", "single rows"],
)
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = documents(sizes)
    found = verify_documents(spark.createDataFrame(rows, SCHEMA), {"text": "text_now"})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_repeated_rows_are_leaves_each(spark):
    rows = [(1, "a", "en", 2, "ok", "ok", "", 0)] * 40
    found = verify_documents(spark.createDataFrame(rows, SCHEMA), {"text": "text_now"}).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows))


def test_no_documents(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA), {"text": "text_now"}).collect() == []
