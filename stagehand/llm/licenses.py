"""Licence scans by template markup.

A licence template is its wording with two kinds of markup:

    [[ words ]]   may be left out
    {{n}}         replaceable by up to n words of any kind (names, years)

Everything else is mandatory and has to match word for word. Each template is
compiled into an automaton over words, and a text is accepted where the
automaton reaches its end. Case and punctuation don't count: words are runs of
letters and digits with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from stagehand.llm.texts import map_texts, table

#: Short phrases whose places are counted: label and wording.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices and licence texts: label and template.
TEMPLATES = {
    "apache-2-notice": """licensed under the apache license version 2 0 [[the license]]
        [[you may not use {{3}} except in compliance with the license]]""",
    "gpl-2": "gnu general public license [[as published by the free software foundation [[either]]]] version 2",
    "gpl-3": "gnu general public license [[as published by the free software foundation [[either]]]] version 3",
    "lgpl": "gnu lesser general public license [[as published by the free software foundation [[either]]]] version {{1}}",
    "agpl-3": "gnu affero general public license [[as published by the free software foundation [[either]]]] version 3",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under a creative commons attribution {{2}} [[international]] license",
    "cc0-1": "cc0 1 0 universal [[public domain dedication]]",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be
        included in all copies or substantial portions of the software the software is provided as is without
        warranty of any kind express or implied including but not limited to the warranties of merchantability
        fitness for a particular purpose and {{2}} in no event shall {{12}} be liable for any claim damages or other
        liability whether in an action of contract tort or otherwise arising from out of or in connection with the
        software or the use or other dealings in the software""",
    "isc-text": """permission to use copy modify and or distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {{12}} disclaims all warranties with regard to this software including all
        implied warranties of merchantability and fitness in no event shall {{12}} be liable for any special direct
        indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether
        in an action of contract negligence or other tortious action arising out of or in connection with the use or
        performance of this software""",
    "bsd-text": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met [[1]] redistributions of source code must retain the above
        copyright notice this list of conditions and the following disclaimer [[2]] redistributions in binary form
        must reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution [[[[3]] neither the name of {{12}} nor
        the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission]] this software is provided by {{12}} as is and any express or implied
        warranties including but not limited to the implied warranties of merchantability and fitness for a particular
        purpose are disclaimed in no event shall {{12}} be liable for any direct indirect incidental special exemplary
        or consequential damages including but not limited to procurement of substitute goods or services loss of use
        data or profits or business interruption however caused and on any theory of liability whether in contract
        strict liability or tort including negligence or otherwise arising in any way out of the use of this software
        even if advised of the possibility of such damage""",
}

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"(\[\[|\]\]|\{\{\d+\}\})")


class Match(NamedTuple):
    label: str
    start: int  # first word, from 0
    end: int  # word after the last
    score: float  # share of the words that are the template's own


class Automaton:
    """States joined by words, by any word (None), or by nothing at all."""

    def __init__(self, template: str) -> None:
        self.words: list[dict[bytes | None, int]] = [{}]
        self.free: list[set[int]] = [set()]
        state, opened = 0, []
        for part in _MARKUP.split(template):
            if part == "[[":
                opened.append(state)
            elif part == "]]":
                state = self._join(state)
                self.free[opened.pop()].add(state)
            elif part.startswith("{{"):
                skips = [state]
                for _ in range(int(part[2:-2])):
                    state = self._step(state, None)
                    skips.append(state)
                state = self._join(state)
                for skipped in skips:
                    self.free[skipped].add(state)
            else:
                for word in words_of(part):
                    state = self._step(state, word)
        if opened:
            raise ValueError("an optional region is not closed")
        self.end = state
        self.start = self._reach({0})
        if self.end in self.start:
            raise ValueError("a template needs a mandatory word")
        self.first = {word for s in self.start for word in self.words[s]}
        if None in self.first:
            raise ValueError("a template starts with a mandatory or optional word")

    def _new(self) -> int:
        self.words.append({})
        self.free.append(set())
        return len(self.words) - 1

    def _step(self, state: int, word: bytes | None) -> int:
        # A fresh state in between keeps words after a skipped region apart.
        self.words[state][word] = new = self._new()
        return new

    def _join(self, state: int) -> int:
        new = self._new()
        self.free[state].add(new)
        return new

    def _reach(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()] - seen:
                seen.add(s)
                todo.append(s)
        return frozenset(seen)

    def match(self, words: list[bytes], at: int) -> tuple[int, int] | None:
        """End of the longest accepted run of words from ``at``, and how many of
        them are the template's own wording; None if there is none."""
        own = dict.fromkeys(self.start, 0)
        best, i = None, at
        while own and i < len(words):
            after: dict[int, int] = {}
            for state, n in own.items():
                for word, gain in ((words[i], 1), (None, 0)):
                    if (to := self.words[state].get(word)) is not None:
                        for s in self._reach({to}):
                            after[s] = max(after.get(s, 0), n + gain)
            own, i = after, i + 1
            if self.end in own:
                best = (i, own[self.end])
        return best


def words_of(text: str) -> list[bytes]:
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower())


class Scanner:
    def __init__(self, templates: Mapping[str, str]) -> None:
        self.by_first: dict[bytes, list[tuple[str, Automaton]]] = {}
        for label, template in templates.items():
            automaton = Automaton(template)
            for word in automaton.first:
                self.by_first.setdefault(word, []).append((label, automaton))

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        by_first = self.by_first
        for at in [i for i, word in enumerate(words) if word in by_first]:
            for label, automaton in by_first[words[at]]:
                if found := automaton.match(words, at):
                    end, own = found
                    yield Match(label, at, end, own / (end - at))


_MATCHES = ArrayType(
    StructType(
        [
            StructField("label", StringType()),
            StructField("start", LongType()),
            StructField("end", LongType()),
            StructField("score", DoubleType()),
        ]
    )
)


def scan_licenses(
    docs: DataFrame, keep: list[str], text: str = "text", templates: Mapping[str, str] | None = None
) -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``matches``: every place where a
    template's mandatory wording stands, as label, first word, word after the
    last, and score. A NULL or empty text has no words and no matches."""
    templates = dict(PHRASES | TEMPLATES if templates is None else templates)

    def make():
        scanner = Scanner(templates)

        def scan(value: str) -> tuple:
            words = words_of(value)
            return len(words), [m._asdict() for m in scanner.matches(words)]

        return scan

    return map_texts(docs, text, keep, make, [StructField("n_words", LongType()), StructField("matches", _MATCHES)])


def documents_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the labels they give.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    short phrases; ``labels`` and ``score`` (of the best match) about all.
    """
    found = scan_licenses(table(spark, data_dir, "documents"), ["doc_id"])
    base = F.filter("matches", lambda m: m["label"].isin(*PHRASES))
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
