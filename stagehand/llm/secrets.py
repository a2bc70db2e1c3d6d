"""Secret scans: known patterns, and literals assigned to sensitive names.

Source and configuration syntax is read as pairs of a name and a literal:
``name = "value"``, ``"name": "value"``, ``name: value``, ``name := value``.
A literal given to one name and then assigned on by that name counts for every
name it reaches. Literals are scored by how sensitive the name is and how much
the value looks like a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from stagehand.llm.texts import map_texts, quoted, table

#: Kinds of finding, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "named")
THRESHOLD = 0.5
REDACTED = "[secret]"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"(?<![=!<>:])(?:=>|:=|=|:)(?![=:/])")
_NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-$")
_LITERAL = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'`,;(){}\[\]<>]+))""")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How sensitive a part of a name makes the name.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "pass": 0.8, "auth": 0.7, "private": 0.6, "key": 0.6,
    "secretkey": 1.0, "accesskey": 1.0, "privatekey": 1.0, "authkey": 0.9, "mnemonic": 1.0,
}
#: Words that also count at the end of a fused name such as dbpass, and ordinary words that end like one.
ENDINGS = ("password", "passwd", "pwd", "passphrase", "secret", "token", "apikey", "secretkey", "accesskey", "pass")
ORDINARY = frozenset("bypass compass encompass overpass surpass trespass underpass".split())
#: Names whose value may be several words.
PHRASES = ("passphrase", "mnemonic")
#: Values that stand for a secret to be filled in.
PLACEHOLDERS = frozenset("changeme password secret token example none null true false undefined todo".split())


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    value: int  # where the secret itself starts


def part_score(part: str) -> float:
    if part in SENSITIVE or part in ORDINARY or not part.endswith(ENDINGS):
        return SENSITIVE.get(part, 0.0)
    return max(SENSITIVE[word] for word in ENDINGS if part.endswith(word))


def name_score(name: str) -> float:
    """How sensitive a name is: its most telling part."""
    return max((part_score(part.lower()) for part in _PARTS.findall(name)), default=0.0)


def value_score(value: str) -> float:
    """How much a value looks like a secret: long, mixed and not a placeholder."""
    if len(value) < 8 or value.lower() in PLACEHOLDERS or any(c.isspace() for c in value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return min(1.0, entropy / 3) * (1.0 if any(c.isdigit() for c in value) else 0.6)


def assignments(text: str) -> list[tuple[str, int, int, bool]]:
    """Names with the span of what is assigned to them, and whether it is quoted."""
    pairs = []
    for op in _OPERATOR.finditer(text):
        end = op.start()
        while end and text[end - 1] in " \t":
            end -= 1
        if end and text[end - 1] in "\"'":
            end -= 1
        start = end
        while start and text[start - 1] in _NAME_CHARS:
            start -= 1
        literal = _LITERAL.match(text, op.end()) if start < end else None
        if literal:
            group = literal.lastindex
            pairs.append((text[start:end], *literal.span(group), group < 3))
    return pairs


def named_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    constants: dict[str, tuple[int, int]] = {}
    found = set()
    for name, start, end, in_quotes in assignments(text):
        value = text[start:end]
        if not in_quotes and value in constants:
            start, end = constants[value]
            value = text[start:end]
        constants[name] = (start, end)
        if in_quotes and name.lower().endswith(PHRASES):
            value = "".join(value.split())
            score = 1.0 if len(value) >= 8 and value.lower() not in PLACEHOLDERS else 0.0
        else:
            score = name_score(name) * value_score(value)
        if score >= THRESHOLD:
            found.add(Span(start, end, "named", start))
    return sorted(found)


def find_secrets(text: str) -> list[Span]:
    """All findings by start, then kind. Those of one pattern never overlap."""
    spans = [Span(*m.span(), "assign", m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [Span(*m.span(), "access", m.start()) for m in _ACCESS.finditer(text)]
    spans += [Span(*m.span(), "hex", m.start()) for m in _HEX.finditer(text)]
    spans += named_secrets(text)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str) -> str:
    """The text with every secret value replaced; names and quotes stay."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = ArrayType(
    StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])
)


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``spans``: start, end (exclusive) and kind of
    every finding, in characters of the whole text. NULL counts as empty."""

    def scan(value: str) -> tuple:
        return ([{"start": s.start, "end": s.end, "kind": s.kind} for s in find_secrets(value)],)

    return map_texts(docs, text, keep, lambda: scan, [StructField("spans", _SPANS)])


def redact_secrets(docs: DataFrame, text: str = "text", n_chars: str | None = None) -> DataFrame:
    """``docs`` with the secrets in its texts replaced. Rows, columns and their
    order stay; NULL stays NULL. ``n_chars`` names a column with the text's
    length, which is brought up to date where the text changed."""

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(redact, na_action="ignore")

    changed = {text: cleaned(quoted(text))}
    if n_chars in docs.columns:
        length = F.length(changed[text]).cast(docs.schema[n_chars].dataType)
        changed[n_chars] = F.when(changed[text] != quoted(text), length).otherwise(quoted(n_chars))
    return docs.withColumns(changed)


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern
    findings, and all spans as kind:start:end."""
    found = scan_secrets(table(spark, data_dir, "documents"), ["doc_id"])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "named")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
