"""Language identification of web pages by Bayesian evidence fusion.

Four kinds of evidence are combined for each page:

* its text, by letter n-gram likelihoods learnt from documents of known language,
* the language its markup declares,
* the suffix of its address,
* the languages of the other pages of its host.

How far a declaration, suffix or host can be trusted is learnt from the pages
themselves: the text's verdicts are added up by grouped aggregation. A host
with few pages leans on its suffix, and a suffix on all pages, so priors are
smoothed from level to level.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from stagehand.llm.texts import bounded, map_texts, quoted, table
from stagehand.runtime import materialize

ORDER = 3  # letters of an n-gram
MAX_TRAINING = 2_000  # documents of each language that the text model reads, roughly
TEXT_WEIGHT = 0.1  # neighbouring n-grams overlap, so they count less than independent evidence
SMOOTHING = 5.0  # pages that the next wider level counts for

_SKIPPED = re.compile(r"(?is)<(script|style|nav|header|footer|aside|head)\b.*?</\1\s*>|<!--.*?-->")
_MAIN = re.compile(r"(?is)<(article|main)\b[^>]*>(.*?)(?:</\1\s*>|\Z)")
_TAG = re.compile(r"(?s)<[^>]*>|&#?\w+;")
_WORDS = re.compile(r"[^\W\d_]+")


def page_text(html: str) -> str:
    """The page's own text: its article if it marks one, without markup."""
    main = " ".join(m[2] for m in _MAIN.finditer(html)) or html
    return _TAG.sub(" ", _SKIPPED.sub(" ", main))


def gram_counts(text: str) -> Counter:
    counts: Counter = Counter()
    for word, n in Counter(_WORDS.findall(text.lower())).items():
        padded = f" {word} "
        for i in range(len(padded) - ORDER + 1):
            counts[padded[i : i + ORDER]] += n
    return counts


class TextModel:
    """Log-likelihoods of letter n-grams in each of ``languages``."""

    def __init__(self, counts: dict[tuple[str, str], int]) -> None:
        self.languages = sorted({language for language, _ in counts})
        grams = {gram for _, gram in counts}
        place = {language: i for i, language in enumerate(self.languages)}
        seen = {gram: np.zeros(len(self.languages)) for gram in grams}
        for (language, gram), n in counts.items():
            seen[gram][place[language]] = n
        totals = sum(seen.values(), np.zeros(len(self.languages))) + 0.5 * (len(grams) + 1)
        self.rare = np.log(0.5 / totals)
        self.grams = {gram: np.log((n + 0.5) / totals) for gram, n in seen.items()}

    def log_likelihoods(self, text: str) -> list[float]:
        """Relative to the likeliest language; all zero for a text without letters."""
        total = np.zeros(len(self.languages))
        for gram, n in gram_counts(text).items():
            total += n * self.grams.get(gram, self.rare)
        return (TEXT_WEIGHT * (total - total.max())).tolist()


def fit_text_model(docs: DataFrame, text: str = "text", language: str = "lang", most: int = MAX_TRAINING) -> TextModel:
    """Count n-grams in about ``most`` documents of each known language, all of a
    language with fewer. A row's digest decides whether it is read, so the same
    table always gives the same model."""
    known = docs.where(quoted(language).isNotNull() & (F.length(quoted(text)) > 0)).select(
        quoted(language).cast("string").alias("language"), quoted(text).alias("text"), F.xxhash64(*map(quoted, docs.columns)).alias("hash")
    )
    rates = materialize(known.groupBy("language").agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) / most)).alias("one_in")))
    chosen = known.join(bounded(rates, rates.count()), "language").where(F.pmod("hash", "one_in") == 0).select("language", "text")

    def count(batches):
        counts: dict[str, Counter] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.setdefault(name, Counter()).update(gram_counts(value.as_py()))
        rows = [(name, gram, n) for name, grams in counts.items() for gram, n in grams.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["language", "gram", "n"])

    counted = chosen.mapInArrow(count, "language string, gram string, n long").groupBy("language", "gram").agg(F.sum("n"))
    return TextModel({(name, gram): n for name, gram, n in counted.collect()})


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def _posterior(logs: Column) -> Column:
    """Chances from unnormalised logarithms."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify_languages(
    pages: DataFrame, model: TextModel, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """One row per page: its id, ``lang``, ``score`` (the chance that it is
    right), ``text_lang``, ``declared``, ``suffix`` and ``host``.

    A NULL or empty page has no text evidence and follows its declaration, host
    and suffix; with a NULL address these are empty, as one host of their own.
    Repeated rows are pages each. Without any known language ``lang`` is NULL.
    """
    n = len(model.languages)
    if not n:
        nothing = F.lit(None).cast("string")
        return pages.select(
            quoted(page_id), nothing.alias("lang"), F.lit(0.0).alias("score"), nothing.alias("text_lang"),
            nothing.alias("declared"), nothing.alias("suffix"), _host(quoted(url)).alias("host"),
        )
    names = F.array(*map(F.lit, model.languages))
    declared = F.lower(F.regexp_extract(quoted(html), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    seen = pages.select(
        quoted(page_id).alias("page"),
        F.coalesce(declared, F.lit("")).alias("declared"),
        _host(quoted(url)).alias("host"),
        quoted(html).alias("html"),
    )
    shared = pages.sparkSession.sparkContext.broadcast(model)
    evidence = materialize(
        map_texts(
            seen, "html", ["page", "declared", "host"],
            lambda: lambda value: (shared.value.log_likelihoods(page_text(value)),),
            [StructField("logs", ArrayType(DoubleType()))],
        )
        .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
        .withColumn("text", _posterior(F.col("logs")))
    )
    sums = F.array(*[F.sum(F.get("text", i)) for i in range(n)])
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)

    hosts = evidence.groupBy("host", "suffix").agg(sums.alias("host_sums"))
    suffixes = evidence.groupBy("suffix").agg(sums.alias("suffix_sums"))
    overall = [total or 0.0 for total in evidence.agg(sums).first()[0]]
    everywhere = F.array(*[F.lit((x + 1.0) / (sum(overall) + n)) for x in overall])

    def smoothed(counts: Column, wider: Column) -> Column:
        return F.zip_with(counts, wider, lambda c, w: (c + SMOOTHING * w) / (total(counts) + SMOOTHING))

    priors = (
        hosts.join(suffixes, "suffix")
        .withColumn("suffix_prior", smoothed(F.col("suffix_sums"), everywhere))
        .select("host", smoothed(F.col("host_sums"), F.col("suffix_prior")).alias("prior"))
    )
    # How often pages of each language carry a declaration, smoothed towards no information.
    declarations = evidence.groupBy("declared").agg(sums.alias("declared_sums"))
    trust = declarations.select(
        "declared",
        F.zip_with("declared_sums", F.array(*[F.lit(float(x)) for x in overall]), lambda c, a: (c + 1.0) / (a + n)).alias("trust"),
    )
    fused = (
        evidence.join(materialize(priors), "host")
        .join(materialize(trust), "declared")
        .withColumn("sum", F.zip_with("logs", F.zip_with("prior", "trust", lambda p, t: F.log(p) + F.log(t)), lambda a, b: a + b))
        .withColumn("chance", _posterior(F.col("sum")))
    )
    best = lambda chances: F.element_at(names, F.array_position(chances, F.array_max(chances)).cast("int"))
    return fused.select(
        F.col("page").alias(page_id),
        best(F.col("chance")).alias("lang"),
        F.array_max("chance").alias("score"),
        best(F.col("text")).alias("text_lang"),
        "declared",
        "suffix",
        "host",
    )


def pages_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    model = fit_text_model(table(spark, data_dir, "documents"))
    return identify_languages(table(spark, data_dir, "pages"), model)
