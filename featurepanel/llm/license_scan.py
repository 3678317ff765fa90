"""Find license notices: an exact set-similarity join of passages with
templates.

A passage is a run of words little longer than the template, anywhere in the
text and across line breaks.  Only texts that hold enough of a template's words
at all are searched for passages.

Template words are put in one global order, rarest in the corpus first.  A
text that contains at least a share ``threshold`` of a template's words must
contain one of the template's first (rarest) words, so only texts that hold
such a word become candidates.  Counts of shared vocabulary and the positions
of the first shared word bound the overlap of the rest before it is counted.
The bounds never exclude a match.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs of ASCII letters and digits and of anything outside ASCII, after A-Z
# have been lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Template:
    """Words of a notice and the label they prove.  A ``phrase`` must stand in
    the text word for word; other templates are compared with passages as
    sets."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

# Usual one-line notices.
NOTICES = (
    Template("mit", "Released under the MIT License."),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    Template("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
)

TEMPLATES = PHRASES + NOTICES


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(_LOWER) if not text.isascii() else text.lower())


def word_counts(docs: DataFrame, text: str, words: Sequence[str]) -> dict[str, int]:
    """How often each of ``words`` occurs in all texts.  Only these words leave
    the tasks, so the result is as long as the list given."""
    wanted = frozenset(words)

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                total.update(filter(wanted.__contains__, words_of(value.as_py() or "")))
        yield pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return {row.word: row.n for row in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class TemplateIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: Sequence[Template], threshold: float, counts: Mapping[str, int]) -> None:
        vocabulary = {word for t in templates for word in words_of(t.text)}
        order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
        self.rank = {word: k for k, word in enumerate(order)}
        self.threshold = threshold
        self.templates = []
        self.by_word: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, t in enumerate(templates):
            ranked = sorted(set(words_of(t.text)), key=self.rank.__getitem__)
            least = len(ranked) if t.phrase else math.ceil(threshold * len(ranked) - 1e-9)
            self.templates.append((t, words_of(t.text), frozenset(ranked), least))
            for place, word in enumerate(ranked[: len(ranked) - least + 1]):
                self.by_word[word].append((k, place))
        self._phrases = {k for k, t in enumerate(templates) if t.phrase}

    def matches(self, block: Sequence[str], phrases: bool) -> dict[int, float]:
        """Containment of every template that reaches its threshold in a block;
        ``phrases`` says which of the two kinds of template to join."""
        shared = self.rank.keys() & block if len(block) > len(self.rank) else {w for w in block if w in self.rank}
        ranked = sorted(shared, key=self.rank.__getitem__)
        found: dict[int, float] = {}
        seen = set()
        for at, word in enumerate(ranked):
            for k, place in self.by_word.get(word, ()):
                if k in seen or (k in self._phrases) != phrases:
                    continue
                seen.add(k)
                _, _, members, least = self.templates[k]
                # What can still be shared from here on, in the global order.
                if min(len(members) - place, len(ranked) - at) >= least:
                    overlap = len(members & shared)
                    if overlap >= least:
                        found[k] = overlap / len(members)
        return found

    def scan(self, text: str) -> dict:
        words = words_of(text)
        places, labels, best = [], set(), 0.0
        base = set()
        for k in self.matches(words, phrases=True):
            template, phrase, _, _ = self.templates[k]
            if starts := _places(words, phrase):
                places += starts
                base.add(template.label)
                best = 1.0
        for k in self.matches(words, phrases=False):
            template, notice, members, least = self.templates[k]
            overlap = _densest(words, members, math.ceil(len(notice) / self.threshold))
            if overlap >= least:
                labels.add(template.label)
                best = max(best, overlap / len(members))
        return {"n_words": len(words), "places": sorted(places), "phrases": sorted(base), "labels": sorted(labels | base), "score": best}


def _densest(words: list[str], members: frozenset[str], width: int) -> int:
    """The most members that stand within ``width`` words of the text."""
    held: deque[tuple[int, str]] = deque()
    counts: Counter = Counter()
    most = 0
    for at, word in enumerate(words):
        if word in members:
            held.append((at, word))
            counts[word] += 1
            while held[0][0] <= at - width:
                _, left = held.popleft()
                counts[left] -= 1
                if not counts[left]:
                    del counts[left]
            most = max(most, len(counts))
    return most


def _places(words: list[str], phrase: list[str]) -> list[int]:
    """Where the phrase's words stand one after another."""
    found, at = [], -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at : at + len(phrase)] == phrase:
            found.append(at)
    return found


NOTICE = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("places", T.ArrayType(T.LongType())),
        T.StructField("phrases", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("score", T.DoubleType()),
    ]
)
_ARROW_NOTICE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.int64())),
        ("phrases", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("score", pa.float64()),
    ]
)


def license_notices(docs: DataFrame, text: str = "text", templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8) -> Column:
    """License notices of each text, as a column for ``docs``.

    The struct holds ``n_words``, the word positions at which phrases start
    (``places``), the labels of phrases and of all templates found, and the
    highest containment (``score``, 0 without a match).  Null and empty texts
    have no words and no labels.  Templates are an argument, so their index is
    as large as the caller's list; texts are read whole, one at a time.
    """
    vocabulary = {word for t in templates for word in words_of(t.text)}
    index = TemplateIndex(templates, threshold, word_counts(docs, text, sorted(vocabulary)))

    @F.arrow_udf(returnType=NOTICE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(x.as_py() or "") for x in texts], _ARROW_NOTICE)

    return scan(F.col(text))
