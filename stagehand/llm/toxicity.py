"""Toxicity scores from class-conditional Kneser-Ney models.

Words are read letter by letter, and two models tell how likely each letter is
after those before it: one has counted toxic texts, one ordinary texts. Letters
after a context that a class has rarely seen fall back on shorter contexts,
whose counts both classes share, so a rare expression tells the classes apart
only as far as its counts do. Spelling variants of an insult score like it.

Most words of a toxic passage are ordinary ones, so it is compared as a mixture:
each word comes from the toxic model with a small chance, else from the ordinary
one. A passage's score is the difference between the log-likelihoods of the
mixture and of the ordinary model over all its words, divided by its length. A
document takes that of its worst passage, so that a few insults in a long text
don't drown. A logistic curve, fitted on labelled documents the models haven't
counted, turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from stagehand.llm.texts import map_texts, quoted, table
from stagehand.runtime import materialize

ORDER = 5  # letters of an n-gram
DISCOUNT = 0.75
PASSAGE = 60  # words
MIXED = 0.1  # share of a toxic passage's words that come from the toxic model
MAX_FITTED = 20_000  # labelled documents of each class that the logistic curve is fitted on at most
MAX_SENT = 5_000_000  # labelled ids sent to every executor; with more, texts are shuffled to meet them
THRESHOLD = 0.3
_WORDS = re.compile(r"[^\W\d_]+")
_EDGE = "\x00"


def grams(word: str) -> Iterable[str]:
    """Each letter of a word, and its end, with the letters before it."""
    padded = _EDGE * (ORDER - 1) + word + _EDGE
    return (padded[i : i + ORDER] for i in range(len(word) + 1))


class Models:
    """The log-likelihood difference of the two models, letter by letter.

    Where neither class has seen a letter after a context, both fall back on
    the same shared probability, which cancels out: only the weights of the two
    fallbacks differ, and they depend on the context alone.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]) -> None:
        shared = _Shared(counts)
        totals: dict[str, list[list[int]]] = {}
        for gram, by_class in counts.items():
            seen = totals.setdefault(gram[:-1], [[0, 0], [0, 0]])
            for side, n in zip(seen, by_class):
                side[0] += n
                side[1] += n > 0
        fallback = {
            context: [DISCOUNT * kinds / n if n else 1.0 for n, kinds in sides] for context, sides in totals.items()
        }
        self.contexts = {context: float(np.log(t / o)) for context, (t, o) in fallback.items()}
        self.grams = {}
        for gram, by_class in counts.items():
            context, below = gram[:-1], shared.probability(gram[1:])
            toxic, ordinary = (
                (max(n - DISCOUNT, 0) / side[0] if side[0] else 0.0) + weight * below
                for n, side, weight in zip(by_class, totals[context], fallback[context])
            )
            self.grams[gram] = float(np.log(toxic / ordinary))

    def word(self, word: str) -> float:
        """Toxic minus ordinary log-likelihood of a lower-case word."""
        known, contexts = self.grams, self.contexts
        return sum(known[g] if g in known else contexts.get(g[:-1], 0.0) for g in grams(word))


class _Shared:
    """Kneser-Ney probabilities of shorter contexts: in how many contexts one
    letter longer a continuation occurs, in either class."""

    def __init__(self, counts: Iterable[str]) -> None:
        self.kinds: Counter[str] = Counter()
        longer = set(counts)
        while longer and len(next(iter(longer))) > 1:
            shorter = [gram[1:] for gram in longer]
            self.kinds.update(shorter)
            longer = set(shorter)
        self.sums: Counter[str] = Counter()
        self.variety: Counter[str] = Counter()
        for gram, n in self.kinds.items():
            self.sums[gram[:-1]] += n
            self.variety[gram[:-1]] += 1
        self.letters = self.variety[""] or 1

    def probability(self, gram: str) -> float:
        if not gram:
            return 1 / self.letters
        total = self.sums[gram[:-1]]
        if not total:
            return self.probability(gram[1:]) if len(gram) > 1 else 1 / self.letters
        own = max(self.kinds[gram] - DISCOUNT, 0) / total
        rest = self.probability(gram[1:]) if len(gram) > 1 else 1 / self.letters
        return own + DISCOUNT * self.variety[gram[:-1]] / total * rest


def evidence(difference: float) -> float:
    """What a word adds to a passage's score, from its toxic minus ordinary log-likelihood."""
    return float(np.logaddexp(np.log(1 - MIXED), np.log(MIXED) + difference))


def worst_passage(models: Models, known: dict[str, float], text: str) -> float:
    """Largest score of any passage; a shorter text is a passage with nothing
    after its end. A repeated word counts once in a passage. ``known`` keeps the
    scores of words for the next texts."""
    words = _WORDS.findall(text.lower())
    size = max(len(words), PASSAGE)
    scores, enters, last = np.zeros(size), np.arange(size), {}
    for i, word in enumerate(words):
        score = known.get(word)
        if score is None:
            if len(known) >= 300_000:
                known.clear()
            known[word] = score = evidence(models.word(word))
        scores[i] = score
        if word in last:  # counts from where passages no longer reach back to the one before
            enters[i] = max(i, last[word] + PASSAGE)
        last[word] = i
    # Sums of what has entered and what has left, for the passage that ends at each word.
    entered = np.bincount(enters, scores, size)[:size].cumsum()
    left = np.concatenate((np.zeros(PASSAGE), scores.cumsum()))[:size]
    return float((entered - left)[PASSAGE - 1 :].max() / PASSAGE)


def logistic(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method; a slight pull towards zero keeps
    them finite where the classes don't overlap."""
    x = np.column_stack([scores, np.ones(len(scores))])
    pull, w = np.diag([1e-3, 1e-3]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - pull @ w
        w = w + np.clip(np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + pull, slope), -20, 20)
    return float(w[0]), float(w[1])


class Scorer:
    """Models with their logistic curve; ``score`` is a probability."""

    def __init__(self, models: Models, slope: float, intercept: float) -> None:
        self.models, self.slope, self.intercept = models, slope, intercept
        self.known: dict[str, float] = {}

    def score(self, text: str) -> float:
        at = self.slope * worst_passage(self.models, self.known, text) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def _labelled(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """The labelled ids: ``id``, ``toxic`` and ``fits``, true for the quarter kept for the curve."""
    ids = labels.select(quoted(doc_id).alias("id"), quoted(label).cast("int").alias("toxic"))
    ids = ids.where("id IS NOT NULL AND toxic IN (0, 1)").distinct()
    return materialize(ids.withColumn("fits", F.pmod(F.xxhash64("id"), F.lit(4)) == 0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most: int = MAX_FITTED,
) -> Scorer:
    """Fit both models and the curve on labelled documents. Three quarters of
    them are counted; of the rest, up to ``most`` of each class fit the curve.
    Without labels of both classes every document scores like any other."""
    known = _labelled(labels, doc_id, label)
    counted, rest = known.where("NOT fits"), known.where("fits")
    texts = docs.select(quoted(doc_id).alias("id"), quoted(text).alias("text"))

    def count(batches):
        words = (Counter(), Counter())
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words[toxic].update(_WORDS.findall((value.as_py() or "").lower()))
        by_class = (Counter(), Counter())
        for seen, counts in zip(words, by_class):
            for word, n in seen.items():
                for gram in grams(word):
                    counts[gram] += n
        rows = [(g, by_class[1][g], by_class[0][g]) for g in by_class[0].keys() | by_class[1].keys()]
        for at in range(0, len(rows), 10_000):
            part = zip(*rows[at : at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], names=["gram", "toxic", "ordinary"])

    counts = (
        texts.join(F.broadcast(counted) if counted.count() <= MAX_SENT else counted, "id")
        .select("text", "toxic")
        .mapInArrow(count, "gram string, toxic long, ordinary long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .toArrow()
        .to_pydict()
    )
    models = Models(dict(zip(counts["gram"], zip(counts["toxic"], counts["ordinary"]))))
    of_class = [rest.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(most) for c in (0, 1)]
    fitted = texts.join(F.broadcast(of_class[0].unionAll(of_class[1])), "id")
    seen: dict[str, float] = {}
    held = _map_scores(fitted, ["toxic"], "text", lambda value: worst_passage(models, seen, value)).toPandas()
    slope, intercept = logistic(held["score"].to_numpy(), held["toxic"].to_numpy(dtype=float))
    return Scorer(models, max(slope, 0.0), intercept)


def _map_scores(docs: DataFrame, keep: list[str], text: str, score) -> DataFrame:
    return map_texts(docs, text, keep, lambda: lambda value: (score(value),), [StructField("score", DoubleType())])


def score_toxicity(docs: DataFrame, scorer: Scorer, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score``, the chance that a text is toxic. NULL
    and empty texts score like a text that speaks for neither class."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    return map_texts(
        docs, text, keep, lambda: lambda value: (shared.value.score(value),), [StructField("score", DoubleType())]
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"]).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
