"""Find benchmark items inside documents.

Windows as long as an item are laid over a document wherever it shares five
consecutive words with that item; no other window can come near it.  At the
ends of a document, where part of an item can be missing, windows are shorter.
Windows and items get 64-bit SimHash fingerprints, cut into four blocks.  Of two
fingerprints within the allowed distance, one block differs in no more than a
quarter of it.  Windows are therefore listed under all values near each of their
blocks, and items under those a little further off, so that an equality join finds
every such pair and few others.  Candidates count only if their weighted shingles
are similar enough, which is checked exactly.

Items of fewer than five words are one shingle: they are found where a document
has exactly these words.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.sources.workspace import reliable_checkpoint

SHINGLE = 5
# Fingerprints of texts with a similarity of 0.8 differ in about 10 bits.
DISTANCE = 15
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Bits in which the listed values differ from a block of a window and of an item.
# Together they reach DISTANCE // BLOCKS.
WINDOW_REACH, ITEM_REACH = 1, 2


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words, between blanks and punctuation;
    none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(df: DataFrame, words: str, keep: list[str]) -> DataFrame:
    """One row for each shingle: its position and hash beside ``keep``."""
    # The outer form keeps Spark from computing the words once more to test for
    # empty arrays; the filter drops the rows that it adds.
    placed = df.select(*dict.fromkeys([*keep, words]), F.posexplode_outer(words).alias("at", "word"))
    placed = placed.where(F.col("at") <= F.size(words) - SHINGLE)
    behind = (F.get(words, F.col("at") + k) for k in range(1, SHINGLE))
    return placed.select(*keep, "at", F.xxhash64("word", *behind).alias("shingle"))


def _hashed(words: Column) -> Column:
    """Hashes of the shingles of a short array of words."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    shingles = F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, shingles)


def fingerprint_blocks(shingles: Column) -> Column:
    """SimHash of shingle hashes, each counted as often as it occurs, cut into
    ``BLOCKS`` blocks of bits."""

    def bit(at: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda sum_, h: sum_ + F.getbit(h, at).cast("int") * 2 - 1)
        return (votes > 0).cast("int")

    def block(at: Column) -> Column:
        bits = F.sequence(at * BLOCK_BITS, at * BLOCK_BITS + BLOCK_BITS - 1)
        return F.aggregate(bits, F.lit(0), lambda value, b: value * 2 + bit(b))

    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), block)


def _numbered(shingles: Column) -> Column:
    """Makes repeated shingles distinct (first, second, ...), so that set
    similarity weighs each by how often it occurs."""
    return F.transform(shingles, lambda h, at: F.xxhash64(h, F.size(F.filter(F.slice(shingles, 1, at + 1), lambda x: x == h))))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, most_shingles: int = 2_000_000) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity, and
    the window (start_word, n_words) that is most like the item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Rows with a
    null id, and texts or items without words never match.  Items of fewer than
    five words match only word by word.  Repeated rows count once.  Items are joined in groups of at most
    ``most_shingles`` shingles, because that side is sent to every task.
    """
    # Words are compared by hash from here on.
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    items = reliable_checkpoint(items.where(F.size("words") > 0).withColumn("length", F.size("words")))
    short = F.array_sort(F.collect_set(F.when(F.col("length") < SHINGLE, F.col("length"))))
    total, short = items.agg(F.sum("length"), short).head()
    groups = max(1, math.ceil((total or 0) / most_shingles))
    spread = items.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", word_hashes(F.col("text")).alias("words"))
    windows = None
    for group in range(groups):
        found = _windows(texts, spread.where((F.col("group") == group) & (F.col("length") >= SHINGLE)), threshold)
        windows = found if windows is None else windows.union(found)
    windows = reliable_checkpoint(windows.distinct())

    # The same passage in many documents is fingerprinted and compared once.
    windows = windows.withColumn("passage", F.xxhash64("window", "length"))
    passages = windows.select("passage", F.col("window").alias("words"), "length").distinct()
    wanted = items.where(F.col("length") >= SHINGLE).withColumn("item", F.xxhash64("item_id", "words"))
    pairs = candidates(passages, wanted).join(passages.select("passage", _hashed(F.col("words")).alias("shingles")), "passage")
    pairs = pairs.join(wanted.select("item", "item_id", _hashed(F.col("words")).alias("wanted")), "item")
    own, other = _numbered(F.col("shingles")), _numbered(F.col("wanted"))
    similarity = F.size(F.array_intersect(own, other)) / F.size(F.array_union(own, other))
    alike = pairs.select("passage", "item_id", similarity.alias("similarity")).where(F.col("similarity") >= threshold)

    hits = windows.join(alike, "passage").select("doc_id", "item_id", "similarity", "start_word", F.size("window").alias("n_words"))
    for group in range(groups if short else 0):
        hits = hits.union(_whole_items(texts, spread.where((F.col("group") == group) & (F.col("length") < SHINGLE)), short))
    best = F.max_by(F.struct("start_word", "n_words"), F.struct("similarity", -F.col("start_word")))
    matches = hits.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), best.alias("best"))
    return matches.select("doc_id", "item_id", "similarity", "best.start_word", "best.n_words")


def _whole_items(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Places where a text has exactly the words of a short item.  ``lengths`` are
    those of the items."""
    starts = texts.select("doc_id", "words", F.posexplode("words").alias("start_word", "word"))
    runs = F.array(*[F.slice("words", F.col("start_word") + 1, n) for n in lengths])
    # Runs cut off by the end of a text repeat a shorter one, which does no harm.
    found = starts.select("doc_id", "start_word", F.explode(F.array_distinct(runs)).alias("words"))
    found = found.join(F.broadcast(items.select("item_id", "words")), "words")
    return found.select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "start_word", F.size("words").alias("n_words"))


def candidates(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (passage, item) of the same ``length`` whose fingerprints can be
    within ``DISTANCE`` bits.  Both sides have their key, ``words`` and length."""
    near = _listed(passages, "passage", WINDOW_REACH).join(_listed(items, "item", ITEM_REACH), ["length", "block"])
    return near.select("passage", "item").distinct()


def _windows(texts: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Windows of the texts, each where an item of ``length`` words would lie that
    is aligned on a shared shingle.  Those that the end or start of a text leaves
    too short to reach the threshold are left out."""
    known = _shingles(items, "words", ["length"])
    known = known.select("shingle", F.col("at").alias("item_at"), "length").distinct()
    found = _shingles(texts, "words", ["doc_id", "words"]).join(F.broadcast(known), "shingle")
    start = F.col("at") - F.col("item_at")
    inside = F.greatest(start, F.lit(0))
    window = F.slice("words", inside + 1, F.col("length") + start - inside)
    laid = found.select("doc_id", inside.alias("start_word"), "length", window.alias("window"))
    return laid.where((F.size("window") - SHINGLE + 1) / (F.col("length") - SHINGLE + 1) >= threshold)


def _listed(df: DataFrame, key: str, reach: int) -> DataFrame:
    """One row for each value within ``reach`` bits of each fingerprint block;
    ``block`` holds the block's number and the value."""
    changes = [sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(BLOCK_BITS), n)]
    blocks = df.select(key, "length", F.posexplode(fingerprint_blocks(_hashed(F.col("words")))).alias("number", "bits"))
    values = blocks.select("*", F.explode(F.lit(changes)).alias("change"))
    return values.select(key, "length", (F.col("number") * (1 << BLOCK_BITS) + F.col("bits").bitwiseXOR(F.col("change"))).alias("block"))
