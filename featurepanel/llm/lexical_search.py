"""Rank documents for many short items at once: a search turned around.

Instead of an index over all documents, an inverted index over the items' terms
is sent to every task.  Documents stream past it: their term counts are looked up
in the index, which gives the document's scores for all items that share a term
with it.  Each task keeps a heap of the best documents for each item, and the
heaps are merged at the end, so what is shuffled does not grow with the texts.

Scores follow BM25 in whole numbers, so they do not depend on the order in which
terms are added up.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurepanel.llm.tables import stored

# Letters, digits and everything outside ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOUND = "item_id long, doc_id long, score long"
# Documents scored at once.
_CHUNK = 500


def terms(text: str | None) -> list[str]:
    """The terms of a text; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode().lower().decode())


def term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document: doc_id, its number of terms, and the place in the
    ``vocabulary`` and the count of each term found there."""
    places = {term: at for at, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.slice(at, _CHUNK)
                lengths, found, counts = [], [], []
                for text in part.column("text"):
                    own = terms(text.as_py())
                    known = Counter([places[term] for term in own if term in places])
                    lengths.append(len(own))
                    found.append(list(known))
                    counts.append(list(known.values()))
                columns = [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


class ItemIndex:
    """For each term its weight and the items that hold it, with how often."""

    def __init__(self, items: list[list[str]], vocabulary: list[str], documents: int, holding: dict[int, int]) -> None:
        self.items = len(items)
        places = {term: at for at, term in enumerate(vocabulary)}
        postings = sorted((places[term], item, n) for item, own in enumerate(items) for term, n in Counter(own).items())
        table = np.array(postings, dtype=np.int64).reshape(-1, 3)
        self.item, self.times = table[:, 1], table[:, 2]
        self.begin = np.searchsorted(table[:, 0], np.arange(len(vocabulary) + 1))
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(at, 0) + 1))) for at in range(len(vocabulary))]
        self.weight = np.array(weights, dtype=np.int64)

    def scores(self, damping: np.ndarray, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Scores of documents (rows) for all items, from the documents' terms."""
        parts = self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[rows]))
        lengths = self.begin[terms + 1] - self.begin[terms]
        at = np.repeat(self.begin[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        out = np.zeros(len(damping) * self.items, dtype=np.int64)
        np.add.at(out, np.repeat(rows * self.items, lengths) + self.item[at], np.repeat(parts, lengths) * self.times[at])
        return out.reshape(len(damping), self.items)


def _best(counted: DataFrame, ids_of_items: list[int | None], index: ItemIndex, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents for each item in each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The heaps keep (score, rank among equal scores, id); the least is on top.
        heaps: list[list[tuple[int, float, int | None]]] = [[] for _ in range(index.items)]
        least = np.ones(index.items, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.slice(at, _CHUNK)
                ids = part.column("doc_id").to_pylist()
                damping = np.array([25 + 75 * n * documents // length for n in part.column("length").to_pylist()], dtype=np.int64)
                held = part.column("terms")
                rows = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
                scores = index.scores(damping, rows, held.flatten().to_numpy(), part.column("counts").flatten().to_numpy())
                for row, item in np.argwhere(scores >= least):
                    entry = (int(scores[row, item]), -math.inf if ids[row] is None else -ids[row], ids[row])
                    if len(heaps[item]) < k:
                        heapq.heappush(heaps[item], entry)
                    elif entry[:2] > heaps[item][0][:2]:
                        heapq.heapreplace(heaps[item], entry)
                    if len(heaps[item]) == k:
                        least[item] = heaps[item][0][0]
        best = [(ids_of_items[item], doc_id, score) for item, heap in enumerate(heaps) for score, _, doc_id in heap]
        columns = list(zip(*best, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, _FOUND)


def _search(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    found = [[term for text in item.texts for term in terms(text)] for item in items]
    vocabulary = sorted({term for own in found for term in own})
    counted = stored(term_counts(docs, vocabulary), "term_counts")
    documents, length = counted.where("length > 0").agg(F.count("*"), F.sum("length")).head()
    holding = {row.term: row["count"] for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    index = ItemIndex(found, vocabulary, documents, holding)
    best = _best(counted, [item.item_id for item in items], index, documents, length or 1, k)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from
    1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Only scores above
    0 count; equal scores are ranked by doc_id, null ones last.  Each row of
    ``docs`` is a document, whether or not its id is repeated.  Different texts
    with the same item_id are one item; exact copies count once.  Null texts and
    texts without terms match nothing.  Empty tables give no rows.

    Items are searched in blocks of about ``block_bytes`` bytes of text, which
    bounds the index that tasks receive; each block reads the documents once.
    """
    docs, items = docs.select("doc_id", "text"), stored(items.select("item_id", "text").where("text is not null").distinct(), "items")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    results = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts = chosen.groupBy("item_id").agg(F.sort_array(F.collect_list("text")).alias("texts")).collect()
        results.append(_search(docs, texts, k))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
