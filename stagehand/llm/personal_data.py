"""Personal data in texts: patterns with checks, and boosted trees for the rest.

E-mail addresses, IP addresses, card numbers and telephone numbers in their usual
form are found by pattern and check. People also write them otherwise: a number
without its country code, ``name (at) example dot org``, a card number with dots.
Wide patterns propose such spans, which may overlap, and boosted trees judge each
by its format and its context.

The trees are trained on the texts themselves. What passes its check is an
example; so is the same span in a disguise, put into the same context. Whatever
else the wide patterns propose is a counter-example. For each kind, documents kept
out of the training set the score from which a span is taken: of the spans taken
there, a stated share must be right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from stagehand.llm.boosting import BoostedTrees, fit_trees
from stagehand.llm.texts import map_texts, quoted, table

#: Kinds, in the order in which those with one start are listed.
KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 20_000  # documents that training reads, roughly
MAX_EXAMPLES = 40_000  # of them, spans that it takes at most
PRECISION = 0.98  # share of the spans taken that must be right, where it can be checked

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: what follows it is the same from everywhere in it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = r"(?: ?[(\[{] ?at ?[)\]}] ?| at )", r"(?: ?[(\[{] ?dot ?[)\]}] ?| dot |\.)"
_WIDE_EMAIL = re.compile(rf"@[a-z0-9-]+|{_AT}[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)+", re.I)
_WIDE = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:(?:\.|\[\.\]| ?, ?)[0-9]++){3,}"),
    "card": re.compile(r"[0-9](?:[ ._/-]?[0-9]){12,}"),
    "phone": re.compile(r"[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,}"),
}
_DIGIT = re.compile(r"[0-9]{2}")
_CUES = {
    "email": re.compile(r"mail|contact|kontakt|correo|write|schreib", re.I),
    "ip": re.compile(r"\bip\b|host|server|addr|from", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|pay", re.I),
    "phone": re.compile(r"phone|call|\btel|fon\b|fax|mobil|m[oó]vil|tél", re.I),
}
CONTEXT = 30  # characters looked at on either side


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """From each ``@`` outwards, so that a long word is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(start, domain.end(), "email")
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def checked_spans(text: str) -> list[Span]:
    """Personal data in its usual form, by start and kind. Spans of one kind
    don't overlap: each pattern goes on behind its last match, right or wrong."""
    found = list(emails(text))
    if _DIGIT.search(text):
        found += [Span(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [Span(*m.span(), "ip") for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [Span(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def proposed_spans(text: str) -> Iterator[Span]:
    """Whatever might be personal data; spans of different kinds may overlap."""
    done = 0
    for m in _WIDE_EMAIL.finditer(text):
        start = m.start()
        while start > max(done, m.start() - 64) and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield Span(start, m.end(), "email")
        done = m.end()
    if _DIGIT.search(text):
        for kind, pattern in _WIDE.items():
            for m in pattern.finditer(text):
                yield Span(*m.span(), kind)


def features(before: str, span: str, after: str, kind: str) -> list[float]:
    """Format of a span, and what stands around it."""
    groups = re.findall("[0-9]+", span)
    inner = {c for c in span if not c.isalnum()}
    words = span.lower()
    return [
        KINDS.index(kind), len(span), sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), len(inner), "(" in inner, " " in inner, "." in inner, "-" in inner, "," in inner,
        words.count("dot"), bool(re.search(r"\bat\b|@", words)), sum(c.isalpha() for c in span),
        before[-1:].isalnum(), after[:1].isalnum(), bool(_CUES[kind].search(before)),
        sum(c.isdigit() for c in before + after),
    ]


def disguised(span: str, kind: str) -> list[str]:
    """Other ways in which people write a span."""
    if kind == "email":
        return [span.replace("@", at).replace(".", dot) for at, dot in ((" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "))]
    if kind == "ip":
        return [span.replace(".", "[.]")]
    if kind == "card":
        digits = _digits(span)
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    national = re.sub(r"^\+[0-9]{1,3}[ .-]+", "", span)
    return [national] if national != span and len(_digits(national)) >= 7 else []


def examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """Kind, label and features of the spans of a text that training learns from."""
    sure = checked_spans(text)
    for start, end, kind in sure:
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        for written in [text[start:end], *disguised(text[start:end], kind)]:
            yield kind, 1, features(before, written, after, kind)
    for start, end, kind in _apart(proposed_spans(text), sure):
        yield kind, 0, features(text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT], kind)


def _apart(spans, taken: list[Span]) -> Iterator[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    covered = sorted(taken)
    starts = np.array([s.start for s in covered])
    ends = np.maximum.accumulate([s.end for s in covered]) if covered else starts
    for span in spans:
        at = int(np.searchsorted(starts, span.end)) if covered else 0
        if not at or ends[at - 1] <= span.start:
            yield span


class Judge(NamedTuple):
    """The trained trees and the score from which a span of each kind is taken."""

    trees: BoostedTrees
    cutoffs: dict[str, float]

    def find(self, text: str) -> list[tuple[Span, float | None]]:
        """Checked spans, without a score, and proposed ones that score enough.
        Of those that overlap, the one with the best score is taken."""
        sure = checked_spans(text)
        scored = []
        for span in _apart(proposed_spans(text), sure):
            start, end, kind = span
            if kind in self.cutoffs:
                around = text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT]
                score = self.trees.score(features(*around, kind))
                if score >= self.cutoffs[kind]:
                    scored.append((span, score))
        # Proposals of one kind don't overlap, so few can meet at one place.
        best: list[tuple[Span, float | None]] = []
        for span, score in sorted(scored, key=lambda found: found[0]):
            if best and span.start < best[-1][0].end:
                if score > best[-1][1]:
                    best[-1] = span, score
            else:
                best.append((span, score))
        return sorted([*((s, None) for s in sure), *best], key=lambda found: (found[0].start, KINDS.index(found[0].kind)))


def fit_judge(
    docs: DataFrame, text: str = "text", sample: int = SAMPLE_DOCS, most: int = MAX_EXAMPLES, precision: float = PRECISION
) -> Judge:
    """Train on about ``sample`` documents, chosen by digest, and ``most`` of their
    spans. Half of the documents set the cutoffs. A kind whose spans can't be told
    apart well enough there gets none: only its checked spans are found."""
    one_in = max(1, docs.count() // sample)
    chosen = docs.select(quoted(text).alias("text"), F.xxhash64(quoted(text)).alias("hash")).where(
        F.col("text").isNotNull() & (F.pmod("hash", F.lit(one_in)) == 0)
    )
    row = StructType([StructField("kind", StringType()), StructField("label", IntegerType()), StructField("row", ArrayType(DoubleType()))])

    def found(value: str) -> tuple:
        return ([{"kind": kind, "label": label, "row": [float(x) for x in row]} for kind, label, row in examples(value)],)

    spans = map_texts(chosen, "text", ["hash"], lambda: found, [StructField("spans", ArrayType(row))])
    rows = spans.select("hash", F.inline("spans")).orderBy(F.xxhash64("hash", "row", "kind"), "label").limit(most).collect()
    x = np.array([r["row"] for r in rows]).reshape(len(rows), len(rows[0]["row"]) if rows else 0)
    y = np.array([r["label"] for r in rows], float)
    held_out = np.array([r["hash"] // one_in % 2 == 0 for r in rows], bool)
    trees = fit_trees(x[~held_out], y[~held_out])
    cutoffs = {}
    for i, kind in enumerate(KINDS):
        judged = sorted(((trees.score(r), label) for r, label in zip(x[held_out], y[held_out]) if r[0] == i), reverse=True)
        right = 0.0
        for n, (score, label) in enumerate(judged, 1):
            right += label
            last_of_score = n == len(judged) or judged[n][0] < score
            if last_of_score and score >= 0.5 and right >= precision * n:
                cutoffs[kind] = score
    return Judge(trees, cutoffs)


_SPANS = ArrayType(
    StructType(
        [StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType()), StructField("score", DoubleType())]
    )
)


def find_personal_data(docs: DataFrame, judge: Judge, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``spans``: start, end (exclusive), kind and score of
    each span, in characters of the whole text; the score is NULL for a checked one.
    A NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def find(value: str) -> tuple:
        return ([{"start": s.start, "end": s.end, "kind": s.kind, "score": score} for s, score in shared.value.find(value)],)

    return map_texts(docs, text, keep, lambda: find, [StructField("spans", _SPANS)])


def redact_personal_data(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` with each span in its texts replaced by its kind, such as ``[email]``."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def redact(value: str) -> str:
        out, at = [], 0
        for span, _ in shared.value.find(value):
            if span.start >= at:
                out += [value[at : span.start], f"[{span.kind}]"]
            at = max(at, span.end)
        return "".join([*out, value[at:]])

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text, redacted(quoted(text)))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: number of checked spans of each kind, a
    digest of them, and all spans as kind:start:end."""
    docs = table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_judge(docs), ["doc_id"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    checked = F.filter("spans", lambda s: s["score"].isNull())
    count = lambda kind: F.size(F.filter(checked, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(checked), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
