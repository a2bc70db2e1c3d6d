"""Quality rules with risk-controlled cutoffs.

Every document gets a few signals (repetition, symbols, shouting...), each a
share from 0 to 1 that is high in bad text. A rule rejects documents whose
signal reaches a cutoff. Cutoffs are chosen on labelled documents, for each
stratum (language) by itself: a cutoff is allowed only if an exact binomial
test shows, at the wanted confidence, that it rejects at most ``RISK`` of the
good documents. A signal's cutoffs are tested from the highest down until one
fails, so that only signals and strata share the error budget (Bonferroni); the
limit holds for all chosen cutoffs at once. Of the
allowed cutoffs the one that rejects most bad documents is taken. A stratum with
too few labels to prove anything gets no rule.

Everything is DataFrame functions: texts are never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.llm.texts import bounded, quoted, stored, table
from stagehand.runtime import materialize

WINDOW = 8  # words of a window that counts as repeated; a power of two
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of a document's words in repeated windows

RISK = 0.01  # share of good documents that the rules of one signal may reject
ERROR = 0.05  # chance that any limit is broken
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
GOOD_WEIGHT = 20  # bad documents that have to go for each good one that does

_SPACE = r" \t\n\x0B\f\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Signals by name, from the columns of ``text_counts``.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "marks": "n_marks / n_words",
}


def text_counts(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``doc`` (the ``keep`` columns of ``docs``) and counts about its text.

    ``n_repeat_words`` is the number of words that lie in an 8-word window found
    twice or more in the text. A NULL text counts as empty.
    """
    content = F.coalesce(quoted(text), F.lit(""))
    words = docs.select(F.struct(*map(quoted, keep)).alias("doc"), content.alias("text")).select(
        "doc",
        F.regexp_extract_all("text", F.lit(f"[^{_SPACE}]+"), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]")).cast("bigint").alias("n_marks"),
    )
    windows = words.select(
        "doc",
        "n_symbols",
        "n_capitals",
        "n_marks",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("windows"),
    )
    # A word's hash joined with the next one's stands for two words, that with
    # the one two further on for four, and so on up to the window.
    joined = 1
    while joined < WINDOW:
        following = F.slice("windows", joined + 1, F.size("windows") + 1)
        windows = windows.withColumn("windows", F.zip_with("windows", following, lambda x, y: F.xxhash64(x, y)))
        joined *= 2
    whole = F.greatest(F.size("windows") - (WINDOW - 1), F.lit(0))
    windows = windows.withColumn("windows", F.slice("windows", F.lit(1), whole))
    # Few texts repeat a window at all; only theirs are sorted to find which.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at")))),
        ),
    ).drop("windows")
    again = F.filter(
        "ordered",
        lambda w, i: (w["hash"] == F.get("ordered", i - 1)["hash"]) | (w["hash"] == F.get("ordered", i + 1)["hash"]),
    )
    places = ordered.withColumn("places", F.sort_array(F.transform(again, lambda w: w["at"]))).drop("ordered")
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"],
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("places")


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def rated(docs: DataFrame, text: str, stratum: str, keep: list[str]) -> DataFrame:
    """``doc`` (the ``keep`` columns, ``stratum`` among them), its counts,
    ``stratum`` and a column for each signal, stored so that texts are read once."""
    signals = {name: F.coalesce(F.expr(f"try_divide({share.replace(' / ', ', ')})"), F.lit(0.0)) for name, share in SIGNALS.items()}
    return stored(
        text_counts(docs, text, keep)
        .withColumn("stratum", F.coalesce(F.col("doc").getField(stratum).cast("string"), F.lit("")))
        .withColumns(signals)
    )


def _at_most(k: Column, n: Column, p: float) -> Column:
    """Exact chance of at most ``k`` successes in ``n`` draws of probability ``p``."""
    first = n * F.log(F.lit(1 - p))
    odds = F.log(F.lit(p / (1 - p)))
    return F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda a, i: F.struct(
            (a["log"] + F.log((n - i + 1) / i) + odds).alias("log"),
            (a["sum"] + F.exp(a["log"] + F.log((n - i + 1) / i) + odds)).alias("sum"),
        ),
        lambda a: a["sum"],
    )


def choose_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """For each ``stratum`` a column per signal with its cutoff, NULL for no rule.

    ``labelled`` has ``stratum``, the signals and ``good`` (boolean). It is
    counted by grouping; the rest works on a row per stratum, signal and cutoff.
    """
    reached = lambda name: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c <= F.col(name)))
    counts = materialize(
        labelled.select(
            "stratum",
            "good",
            F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), reached(s).alias("level")) for s in SIGNALS])).alias("s"),
        )
        .groupBy("stratum", "s.signal", "s.level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    tests = max(1, counts.select("stratum").distinct().count()) * len(SIGNALS)
    by_signal = Window.partitionBy("stratum", "signal")
    upward = by_signal.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    few = F.when(F.col("good") <= F.col("n") * risk, _at_most(F.col("good"), F.col("n"), risk) <= error / tests)
    allowed = (
        counts.withColumn("n", F.sum("good").over(by_signal))
        .withColumns({"good": F.sum("good").over(upward), "bad": F.sum("bad").over(upward)})
        .withColumn("few", F.coalesce(few, F.lit(False)))
        .withColumn("allowed", F.bool_and("few").over(upward))
        .where("level > 0 AND allowed")
        .withColumn("gain", F.col("bad") - GOOD_WEIGHT * F.col("good"))
        .where("gain > 0")
    )
    cutoff = F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("best.level"))
    best = allowed.groupBy("stratum", "signal").agg(F.max(F.struct("gain", "level")).alias("best"))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("signal") == s, cutoff)).alias(f"max_{s}") for s in SIGNALS])


def judged(ratings: DataFrame, labels: DataFrame, doc_id: str, risk: float = RISK) -> DataFrame:
    """``ratings`` with ``base_failed`` and ``kept``. ``labels`` has the id and
    ``quality`` (1: good, 0: bad; NULL rows don't count)."""
    known = labels.where("quality IS NOT NULL").select(quoted(doc_id).alias("id"), (F.col("quality") == 1).alias("good"))
    own = ratings.select(F.col("doc").getField(doc_id).alias("id"), "stratum", *SIGNALS)
    cutoffs = materialize(choose_cutoffs(own.join(known.distinct(), "id"), risk))
    broken = F.lit(False)
    for s in SIGNALS:
        broken = broken | F.coalesce(F.col(s) >= F.col(f"max_{s}"), F.lit(False))
    return (
        ratings.join(bounded(cutoffs, cutoffs.count()), "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~broken)
    )


def drop_bad_documents(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang"
) -> DataFrame:
    """``docs`` without those that fail the base rules or a chosen cutoff, all
    columns kept. Repeated rows share a verdict; an empty table stays empty."""
    return judged(rated(docs, text, stratum, docs.columns), labels, doc_id).where("kept").select("doc.*")


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    ratings = rated(table(spark, data_dir, "documents"), "text", "lang", ["doc_id", "lang"])
    verdicts = judged(ratings, table(spark, data_dir, "labels"), "doc_id")
    return verdicts.select("doc.doc_id", *_COUNTS, "base_failed", "kept", *SIGNALS)

