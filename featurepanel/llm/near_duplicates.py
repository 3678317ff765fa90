"""Find documents that share most of their five-word shingles: a Jaccard
similarity join by MinHash banding.

Equal texts count as one text from the start.  Signatures are cut into bands
sized for a target recall, and texts that agree on a band meet in a bucket.
All texts of a bucket are compared with each other on their full shingle sets.
Large buckets are cut into blocks, and each pair of blocks is a piece of work of
bounded size, so that one bucket can spread over many tasks.  A piece returns
counts and one link for each text, not its pairs; links join texts into classes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepanel.llm.tables import key_filter, stored
from featurepanel.sources.workspace import reliable_checkpoint

WORD = re.compile(r"\w+")
SHINGLE = 5
_MIX = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def band_shape(threshold: float, recall: float = 0.999, most: int = 144) -> tuple[int, int]:
    """Bands and rows per band: the longest bands (fewest chance meetings) for
    which pairs at the threshold still meet with probability ``recall``, using
    at most ``most`` hash functions."""
    shapes = []
    for rows in range(1, most + 1):
        meet = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - meet)) if meet < 1 else 1
        if bands * rows <= most:
            shapes.append((bands, rows))
    return shapes[-1]


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text as hashes.  A text of fewer than five
    words is one shingle, and one without words has none."""
    words = [WORD.findall(text.lower()) for text in texts]
    flat, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object)) if any(words) else ([], [])
    hashes = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[flat] if len(flat) else np.zeros(0, np.uint64)
    sets, at = [], 0
    for ws in words:
        own = hashes[at : at + len(ws)]
        at += len(ws)
        count = max(len(own) - SHINGLE + 1, min(len(own), 1))
        mixed = np.full(count, len(own) if len(own) < SHINGLE else SHINGLE, dtype=np.uint64)
        for k in range(min(SHINGLE, len(own))):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[k] + own[k : k + count]
        mixed = (mixed ^ (mixed >> np.uint64(33))) * _MIX[0]
        sets.append(np.unique(mixed ^ (mixed >> np.uint64(29))))
    return sets


class Signer:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int) -> None:
        rng = np.random.default_rng(5)
        self.shape = (bands, rows)
        self.factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
        self.weights = rng.integers(0, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factors), 0xFFFFFFFF, dtype=np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 2048):
            part = short[at : at + 2048]
            np.minimum(lowest, (self.factors[:, None] * part + self.shifts[:, None]).min(axis=1), out=lowest)
        mixed = (lowest.reshape(self.shape).astype(np.uint64) * self.weights).sum(axis=1, dtype=np.uint64)
        return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _sketch(docs: DataFrame, threshold: float) -> DataFrame:
    """doc_id, node (a hash that stands for the text) and band hashes; both are
    null for null texts, and texts without words have no bands."""
    signer = Signer(*band_shape(threshold))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                sets = shingle_sets([t or "" for t in texts])
                bands = [signer.bands(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("node"), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "node", "bands"])

    return docs.mapInArrow(sign, "doc_id long, node long, bands array<long>")


def _meetings(sketch: DataFrame, block: int) -> DataFrame:
    """The buckets in which each text meets others: node and ``met``, an array of
    band, value and the number of blocks that the bucket is cut into.

    Of several buckets with the same texts only that of the first band counts.
    """
    texts = sketch.where("bands is not null").select("node", "bands").dropDuplicates(["node"])
    rows = texts.select("node", F.posexplode("bands").alias("band", "value"))
    members = [F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two")]
    shared = rows.groupBy("band", "value").agg(*members).where("texts > 1")
    first = shared.groupBy("texts", "one", "two").agg(F.min(F.struct("band", "value")).alias("bucket"))
    # Hashing the key after the aggregation makes the join shuffle both sides,
    # which lets Spark split the partition of a large bucket.
    kept = stored(first.select(F.xxhash64("bucket.band", "bucket.value").alias("key"), F.ceil(F.col("texts") / block).alias("blocks")))
    found = rows.join(kept, F.xxhash64("band", "value") == F.col("key"))
    return found.groupBy("node").agg(F.collect_list(F.struct("band", "value", "blocks")).alias("met"))


def _block_pairs(texts: DataFrame) -> DataFrame:
    """Send each text of ``_meetings`` to every pair of blocks (low, high) that
    its own block is part of; any two texts of a bucket then meet in one pair."""
    spots = texts.select("*", F.explode("met").alias("at")).select("*", "at.*").drop("at")
    placed = spots.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    paired = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")


def _overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each two sets share."""
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = counts[codes] > 1
    codes, owners = (np.cumsum(counts > 1) - 1)[codes[common]], owners[common]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        part = slice(*np.searchsorted(codes, [start, start + width]))
        holds = np.zeros((len(sets), min(width, int(codes[-1]) + 1 - start)), dtype=np.float32)
        holds[owners[part], codes[part] - start] = 1
        shared += holds @ holds.T
    return shared


def _links(docs: DataFrame, keepers: DataFrame, meetings: DataFrame, threshold: float) -> DataFrame:
    """All pairs of a bucket whose shingle sets reach the threshold, summed up for
    each text and pair of blocks: node, links (the texts like it) and hub (the
    first of the texts that these links join it with).

    A pair counts only in the first band on which it agrees.
    """
    routes = stored(meetings.join(keepers.select("node", F.col("keeper").alias("at")), "node"))
    texts = docs.where(key_filter(routes, "node")(F.col("node"))).withColumnRenamed("node", "hash")
    sent = texts.join(routes, F.col("doc_id").eqNullSafe(F.col("at")) & (F.col("hash") == F.col("node"))).select("node", "text", "met")

    def compare(group: pa.Table) -> pa.Table:
        # Rows can repeat a text together with its id.
        nodes, rows = np.unique(group["node"].to_numpy(), return_index=True)
        group = group.take(rows).combine_chunks()
        sets = [s for at in range(0, len(nodes), 50) for s in shingle_sets(group["text"][at : at + 50].to_pylist())]
        sizes, shared = np.array([len(s) for s in sets]), _overlaps(sets)
        alike = shared >= threshold * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(alike, False)
        if group["low"][0] != group["high"][0]:
            own = group["own"].to_numpy()
            alike &= own[:, None] != own
        met = pa.concat_arrays(group["met"].chunks)
        owners, spots = np.repeat(np.arange(len(nodes)), met.value_lengths()), met.flatten()
        bands, values = spots.field("band").to_numpy(), spots.field("value").to_numpy()
        for band in np.unique(bands[bands < group["band"][0].as_py()]):
            at, value = owners[bands == band], values[bands == band]
            alike[np.ix_(at, at)] &= value[:, None] != value
        first = np.arange(len(nodes))
        while True:
            heard = np.minimum(first, np.where(alike, first, len(nodes)).min(axis=1))
            if (heard == first).all():
                break
            first = heard
        links = alike.sum(axis=1)
        return pa.table({"node": nodes[links > 0], "hub": nodes[first[links > 0]], "links": links[links > 0]})

    return _block_pairs(sent).groupBy("band", "value", "low", "high").applyInArrow(compare, "node long, hub long, links long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each connected component: (node, label).

    Labels spread along links until none changes; the links come in stars, so
    this takes few rounds.
    """
    both = reliable_checkpoint(links.select("node", "hub").union(links.select("hub", "node")).distinct())
    labels = reliable_checkpoint(both.groupBy("node").agg(F.least("node", F.min("hub")).alias("label")))
    while True:
        heard = both.join(labels.withColumnRenamed("node", "at"), F.xxhash64("hub") == F.xxhash64("at")).groupBy("node").agg(F.min("label").alias("heard"))
        spread = labels.join(heard, "node").select("node", F.least("label", "heard").alias("label"), (F.col("heard") < F.col("label")).alias("changed"))
        spread = reliable_checkpoint(spread)
        labels = spread.drop("changed")
        if spread.where("changed").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text", block: int = 256) -> DataFrame:
    """The class of each row: doc_id, class_id, copies, links, text_hash and
    keeper.

    Rows are in one class if their texts are equal or linked by a chain of texts
    whose shingle sets have a Jaccard similarity of at least ``threshold``.
    ``class_id`` is the smallest doc_id of the class, ``copies`` the number of
    rows with the same text, ``links`` the number of other texts that reach the
    threshold with it.  ``keeper`` marks the text that stands for its class (rows that
    repeat it with the same doc_id are marked too).  A null text is a class of
    its own; empty texts are copies of each other.  Texts are told apart by
    64-bit hashes.  Large buckets are compared in blocks of about ``block`` texts.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("node"))
    sketch = reliable_checkpoint(_sketch(docs, threshold))
    keepers = reliable_checkpoint(sketch.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("copies")))
    links = reliable_checkpoint(_links(docs, keepers, _meetings(sketch, block), threshold))
    labels = connected(links)
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = keepers.join(labels, "node", "left").join(degree, "node", "left")
    named = named.withColumn("label", F.coalesce("label", "node"))
    # Texts without an id only stand for a class if none of its texts has one.
    order = F.struct(F.col("keeper").isNull(), "keeper", "node")
    first = named.groupBy("label").agg(F.min("keeper").alias("class_id"), F.min_by("node", order).alias("chosen"))
    # Hashed again, so that Spark can split the partition of a large class.
    named = named.join(first.withColumnRenamed("label", "of"), F.xxhash64("label") == F.xxhash64("of"))
    classes = named.select(
        F.xxhash64("node").alias("key"), "class_id", "copies", "links", F.when(F.col("node") == F.col("chosen"), F.struct("keeper")).alias("stands")
    )
    joined = sketch.select("doc_id", "node", F.xxhash64("node").alias("at")).join(reliable_checkpoint(classes), F.col("node").isNotNull() & (F.col("at") == F.col("key")), "left")
    lone = F.col("node").isNull()
    return joined.select(
        "doc_id",
        F.when(lone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.col("node").alias("text_hash"),
        (lone | (F.col("stands").isNotNull() & F.col("doc_id").eqNullSafe(F.col("stands.keeper")))).alias("keeper"),
    )


def one_per_class(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, one row stays."""
    classes = near_duplicate_classes(docs, threshold, doc_id, text)
    dropped = stored(classes.where("not keeper").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    again = stored(classes.where("keeper and text_hash is not null").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).count().where("count > 1"))
    hashed = F.xxhash64(docs[text])
    same = docs[doc_id].eqNullSafe(F.col("_id")) & (hashed == F.col("_hash"))
    # Only rows that may have to go are moved; null texts have no duplicates.
    listed = dropped.select("_hash").union(again.select("_hash"))
    moved = docs[text].isNotNull() & key_filter(listed, "_hash")(hashed)
    kept = docs.where(moved).join(dropped, same, "left_anti")
    if not again.isEmpty():
        # Rows that repeat a kept row, id and all.
        kept = kept.join(again, same, "left_anti").union(docs.where(moved).join(again, same, "left_semi").dropDuplicates([doc_id, text]))
    return docs.where(~moved).union(kept)
