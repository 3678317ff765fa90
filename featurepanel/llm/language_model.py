"""Score documents with a bigram language model of the corpus they are in.

The model is a pair of count tables over all documents, one for words and one
for bigrams.  Scores follow the "stupid backoff" rule: the relative frequency of
a word after the one before it, or a fixed share of its overall frequency where
the pair is rare.

Bigrams of very frequent words make up much of any text.  Their counts are summed
where the texts are read and sent to all tasks as a table of bounded size, so
that they are scored in place.  The other distinct bigrams of every document are
dealt by the hash of the bigram, meet its count there, and their logarithms are
summed per document.

Frequent words travel as short numbers and find their counts in a broadcast
table of bounded size; all other words travel as hashes and are joined with the
word counts.  All these ways give the same score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurepanel.sources.workspace import reliable_checkpoint

WORD = re.compile(r"\w+")
BACKOFF = 0.4
# Stands before the first word of a text.  Hashes of words are negative, and
# numbers of frequent words positive.
START = 0
COLUMNS = ["doc_id", "pair", "before", "word", "n", "scored"]
_SIGN = np.uint64(1 << 63)


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, all words as codes, and the hash that
    each code stands for."""
    found = [WORD.findall((t or "").lower()) for t in texts]
    lengths = np.array([len(words) for words in found])
    codes, distinct = pd.factorize(np.array([w for words in found for w in words], dtype=object))
    hashes = pd.util.hash_array(distinct, categorize=False) | _SIGN if len(codes) else np.zeros(0, np.uint64)
    return lengths, codes, hashes.view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs (single, count), and under ``START`` how many
    texts have a first word."""

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                lengths, codes, hashes = _words(batch.column(0).slice(at, 500).to_pylist())
                n = np.bincount(codes, minlength=len(hashes))
                columns = [np.append(hashes, START), np.append(n, np.count_nonzero(lengths))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["single", "n"])

    return docs.select("text").mapInArrow(count, "single long, n long").groupBy("single").agg(F.sum("n").alias("count"))


def frequent_words(singles: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The words above a count that at most ``most`` words reach, and these
    counts, by falling count."""
    level = F.floor(F.log2("count") * 8)
    words = singles.where(F.col("single") != START)
    sizes = words.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    fits = sizes["level"][sizes["count"].cumsum() <= most]
    if fits.empty:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    single, count = _columns(words.where(level >= int(fits.min())).select("single", "count"))
    order = np.lexsort((single, -count))
    return single[order], count[order]


def _columns(df: DataFrame) -> list[np.ndarray]:
    """The columns of a small table of numbers.  Arrow keeps them compact, where
    rows of Python objects would take many times the memory."""
    return [column.to_numpy() for column in df.toArrow().columns]


def _pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) + word.view(np.uint64)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) | _SIGN).view(np.int64)


def _numbered(batch: pa.RecordBatch, ordered: np.ndarray, places: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts of a batch at a time: their rows, and for each distinct
    word the name it travels by; the place of its text, the code of the word
    before it (-1 at the start) and its own code, as one number for each word."""
    for at in range(0, len(batch), 250):
        part = batch.slice(at, 250)
        lengths, codes, names = _words(part.column("text").to_pylist())
        if len(ordered):
            place = np.minimum(np.searchsorted(ordered, names), len(ordered) - 1)
            names = np.where(ordered[place] == names, places[place], names)
        before = np.append(-1, codes[:-1])[: len(codes)]
        before[(np.cumsum(lengths) - lengths)[lengths > 0]] = -1
        yield part, np.repeat(np.arange(len(lengths)), lengths), np.append(names, START), np.stack([before, codes])


def _common(before: np.ndarray, word: np.ndarray, most: int) -> np.ndarray:
    """Whether the places of two words, by falling count, multiply to ``most``
    at most.  About ``most`` times its logarithm bigrams can do so, and any other
    bigram makes up less than one word in the square root of ``most``."""
    return (before >= 0) & (word > 0) & (np.maximum(before, 1) * np.maximum(word, 0) <= most)


def common_bigrams(docs: DataFrame, frequent: np.ndarray, shift: int, most: int) -> DataFrame:
    """How often each bigram of very frequent words occurs: pair and total."""
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], order + 1))

    def count(batches):
        for batch in batches:
            for _, _, names, (before, codes) in _numbered(batch, *known.value):
                # Only words that can be part of such a bigram are looked at.
                previous, word = names[before], names[codes]
                chosen = _common(previous, word, most)
                pair, n = np.unique((previous[chosen] << shift) + word[chosen], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("total"))


@dataclass
class CommonBigrams:
    """Scores bigrams of very frequent words.  ``pairs`` (ascending) have the
    logarithms ``totals`` of their counts; others of the kind are too rare to count.
    ``singles`` are the logarithms of word counts by place."""

    most: int
    shift: int
    pairs: np.ndarray
    totals: np.ndarray
    singles: np.ndarray
    backoff: float

    def scores(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each bigram counts, and its logarithm."""
        pair = (before << self.shift) + word
        backed_off = self.singles[word] + self.backoff
        if not len(self.pairs):
            return np.zeros(len(pair), bool), backed_off
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = self.pairs[place] == pair
        return found, np.where(found, self.totals[place] - self.singles[before], backed_off)


def document_bigrams(docs: DataFrame, frequent: np.ndarray, common: CommonBigrams) -> DataFrame:
    """The distinct bigrams of each document with their number: doc_id, pair,
    before, word and n.

    A word of ``frequent`` is given by its place there, from 1.  If both words
    are, ``pair`` holds both places, the first one shifted, and before and word are
    null; else ``pair`` is a hash.  Those of very frequent words are summed up in
    one row for each document, which only has ``scored``.
    """
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], order + 1, common))
    scored = pa.struct([("n", pa.int64()), ("known", pa.int64()), ("sum", pa.float64())])

    def count(batches):
        ordered, places, common = known.value
        for batch in batches:
            for part, row, names, (before, codes) in _numbered(batch, ordered, places):
                key = (row * len(names) + before + 1) * len(names) + codes
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                row, previous, word = row[first], names[before[first]], names[codes[first]]

                here = _common(previous, word, common.most)
                counts, logs = common.scores(previous[here], word[here])
                sums = [np.bincount(row[here], n[here] * x, len(part)) for x in (np.ones(len(logs)), counts, logs)]
                sums = pa.StructArray.from_arrays([pa.array(x).cast(f.type) for x, f in zip(sums, scored, strict=True)], fields=list(scored))
                # These rows have no bigram; their hashes only spread them.
                spread = _pair_hash(np.arange(len(part)), sums.field("sum").to_numpy().view(np.int64))
                empty = [pa.nulls(len(part), kind) for kind in (pa.int64(), pa.int64(), pa.int32())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spread), *empty, sums], COLUMNS)

                row, previous, word, n = (x[~here] for x in (row, previous, word, n))
                both = (previous >= 0) & (word >= 0)
                pair = np.where(both, (previous << common.shift) + word, _pair_hash(previous, word))
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(pair), pa.array(previous, mask=both), pa.array(word, mask=both)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int32()), pa.nulls(len(n), scored)], COLUMNS)

    schema = "doc_id long, pair long, before long, word long, n int, scored struct<n: long, known: long, sum: double>"
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def backoff_scores(docs: DataFrame, least: int = 2, most_frequent: int = (1 << 19) - 1, most_common: int = 1 << 17) -> DataFrame:
    """The mean log probability per word of every document: doc_id, n_words,
    seen (share of words whose bigram counts) and score.

    Counts cover all documents.  Bigrams that occur fewer than ``least`` times
    back off to single words.  Rows with the same doc_id are scored as one
    document.  Null texts and texts without words have no words and a null
    score.  ``most_frequent`` bounds the broadcast table of frequent words, and
    ``most_common`` that of their bigrams (see ``_common``); neither has an
    influence on the scores.
    """
    singles = reliable_checkpoint(word_counts(docs))
    sums = {r.start: r.n for r in singles.groupBy((F.col("single") == START).alias("start")).agg(F.sum("count").alias("n")).collect()}
    total = sums.get(False) or 1
    frequent, counts = frequent_words(singles, most_frequent)
    log_counts = np.log(np.append(max(1, sums.get(True) or 1), counts))
    table = pa.table({"place": np.arange(len(log_counts)), "log_count": log_counts})
    table = F.broadcast(docs.sparkSession.createDataFrame(table))

    shift = len(frequent).bit_length()
    pair, times = _columns(common_bigrams(docs, frequent, shift, most_common).where(F.col("total") >= least))
    order = np.argsort(pair)
    backoff = math.log(BACKOFF / total)
    common = CommonBigrams(most_common, shift, pair[order], np.log(times[order]), log_counts, backoff)
    bigrams = document_bigrams(docs, frequent, common)
    pairs = bigrams.withColumn("total", F.sum("n").over(Window.partitionBy("pair")))
    before = F.coalesce("before", F.shiftright("pair", shift))
    word = F.coalesce("word", F.col("pair").bitwiseAND(F.lit((1 << shift) - 1)))
    # A known pair is divided by the count of its first word; other words need
    # their own count.
    known = F.col("total") >= least
    terms = pairs.select(
        "doc_id",
        "n",
        F.when(known, F.col("n")).otherwise(0).alias("known"),
        F.when(known, before).otherwise(word).alias("single"),
        F.when(known, -F.col("n")).otherwise(F.col("n")).alias("times"),
        (F.col("n") * F.when(known, F.log("total")).otherwise(backoff)).alias("sum"),
        "scored",
    )
    terms = terms.join(table, F.col("single") == F.col("place"), "left")
    rare = F.when(F.col("place").isNull() & F.col("scored").isNull(), F.col("single")).alias("rare")
    parts = terms.groupBy("doc_id", rare).agg(
        F.sum(F.coalesce("scored.n", "n")).alias("n"),
        F.sum(F.coalesce("scored.known", "known")).alias("known"),
        F.sum("times").alias("times"),
        F.sum(F.coalesce("scored.sum", F.col("sum") + F.col("times") * F.coalesce("log_count", F.lit(0.0)))).alias("sum"),
    )
    parts = reliable_checkpoint(parts)
    looked_up = parts.where("rare is not null").join(singles, F.col("rare") == F.col("single"))
    looked_up = looked_up.select("doc_id", "n", "known", (F.col("sum") + F.col("times") * F.log("count")).alias("sum"))
    every = docs.select("doc_id", F.lit(0).alias("n"), F.lit(0).alias("known"), F.lit(0.0).alias("sum"))
    rows = parts.where("rare is null").select("doc_id", "n", "known", "sum").union(looked_up).union(every)
    scores = rows.groupBy("doc_id").agg(F.sum("n").alias("n_words"), F.sum("known").alias("known"), F.sum("sum").alias("sum"))
    words = F.nullif("n_words", F.lit(0))
    return scores.select("doc_id", "n_words", (F.col("known") / words).alias("seen"), (F.col("sum") / words).alias("score"))
