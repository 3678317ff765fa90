"""Split documents into shards of near-equal size that keep equal texts
together: balanced label propagation.

Documents with equal texts are linked.  In each round a document may move to
the shard that already holds most of its text's copies, as far as that shard's
quota reaches.  Afterwards, documents without links fill what differences are
left.  Rounds only move a narrow table (no texts), and the driver only sees
sums by shard and hash bucket.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurepanel.sources.workspace import reliable_checkpoint

BUCKETS = 2048


def _bucket(*of: str) -> Column:
    return F.pmod(F.xxhash64(*of, F.lit("bucket")), F.lit(BUCKETS)).cast("int")


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 3, slack: float = 0.1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every row to a shard from 0 to ``shards`` - 1.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, copies (rows
    with the same text), shard and slot (position in the shard, without gaps
    from 0).  Null texts have size 1, no checksum and no links.  Shard sizes
    end up as close as single documents and hash buckets allow.  A text whose
    copies exceed a shard's quota (the mean size plus ``slack``) is spread over
    several shards.
    """
    nodes = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("same"),
    )
    nodes = nodes.withColumn("bucket", _bucket("doc_id", "same"))
    nodes = reliable_checkpoint(nodes.withColumn("shard", F.pmod(F.xxhash64("doc_id", "same"), F.lit(shards)).cast("int")))
    for _ in range(rounds):
        moved = _propagate(nodes, shards, slack)
        if moved is None:
            break
        nodes = moved
    nodes = _level(_with_copies(nodes), shards)
    return _with_slots(nodes).select("doc_id", "size", "text_crc32", "copies", "shard", "slot")


def _groups(nodes: DataFrame) -> DataFrame:
    """Each text with several copies: their size, number and spread, and the
    shard that holds most of them (ties fall to different shards by text)."""
    held = nodes.where("same is not null").groupBy("same", "shard").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    best = F.max_by("shard", F.struct("held", F.xxhash64("same", "shard")))
    groups = held.groupBy("same").agg(best.alias("target"), F.count("*").alias("spread"), F.sum("held").alias("weight"), F.sum("n").alias("copies"))
    # The key is hashed once more so that the join below shuffles both sides,
    # which lets Spark split the partition of a frequent text.
    return groups.where("copies > 1").withColumn("link", F.xxhash64("same")).drop("same")


def _propagate(nodes: DataFrame, shards: int, slack: float) -> DataFrame | None:
    """One round of moves; None when no document wants to move."""
    groups = _groups(nodes).where("spread > 1").select("link", "target", "weight")
    sizes = _sizes(nodes, shards)
    limit = sum(sizes) / shards * (1 + slack)
    # Copies of very frequent texts queue behind all others.
    last = F.when(F.col("weight") > limit / 8, BUCKETS).otherwise(0)
    wishes = nodes.join(groups, F.xxhash64(nodes["same"]) == groups["link"], "left").withColumn("place", F.col("bucket") + last)
    wishes = reliable_checkpoint(wishes.withColumn("target", F.when(F.col("target") != F.col("shard"), F.col("target"))).drop("link", "weight"))
    flows = wishes.where("target is not null").groupBy("shard", "target", "place").agg(F.sum("size").alias("size")).collect()
    if not flows:
        return None
    room = [limit - size for size in sizes]
    queues: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for flow in flows:
        room[flow.shard] += flow.size
        queues[flow.target][flow.place] += flow.size
    admitted = F.lit(False)
    for target, queue in queues.items():
        cut, taken = 0, 0
        for place in sorted(queue):
            taken += queue[place]
            if taken > room[target]:
                break
            cut = place + 1
        admitted = admitted | ((F.col("target") == target) & (F.col("place") < cut))
    return wishes.withColumn("shard", F.when(admitted, F.col("target")).otherwise(F.col("shard"))).drop("target", "place")


def _sizes(nodes: DataFrame, shards: int) -> list[int]:
    found = {row.shard: row.size for row in nodes.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _with_copies(nodes: DataFrame) -> DataFrame:
    groups = _groups(nodes).select("link", "copies")
    joined = nodes.join(groups, F.xxhash64(nodes["same"]) == groups["link"], "left").drop("link")
    return reliable_checkpoint(joined.withColumn("copies", F.coalesce("copies", F.lit(1))))


def _level(nodes: DataFrame, shards: int) -> DataFrame:
    """Move hash buckets of documents from large to small shards, documents
    without copies first and larger buckets before smaller ones."""
    linked = (F.col("copies") > 1).alias("linked")
    parts = nodes.groupBy("shard", linked, "bucket").agg(F.sum("size").alias("size")).collect()
    sizes = [0] * shards
    for part in parts:
        sizes[part.shard] += part.size
    mean = sum(sizes) / shards
    moves = []
    for part in sorted(parts, key=lambda p: (p.linked, -p.size, p.shard, p.bucket)):
        target = min(range(shards), key=sizes.__getitem__)
        # A move helps while the receiver stays below what the giver had.  Links
        # are only cut for differences that matter.
        if sizes[part.shard] > mean * (1.005 if part.linked else 1) and sizes[target] + part.size < sizes[part.shard]:
            sizes[part.shard] -= part.size
            sizes[target] += part.size
            moves.append((part.shard, part.linked, part.bucket, target))
    if not moves:
        return nodes
    # At most two rows for each shard and bucket.
    table = nodes.sparkSession.createDataFrame(moves, "shard int, linked boolean, bucket int, target int")
    moved = nodes.withColumn("linked", linked).join(F.broadcast(table), ["shard", "linked", "bucket"], "left")
    return reliable_checkpoint(moved.withColumn("shard", F.coalesce("target", "shard")).drop("target", "linked"))


def _with_slots(nodes: DataFrame) -> DataFrame:
    """Positions from 0 in each shard: numbered by bucket, so that no task sorts
    a whole shard, behind the rows of the buckets before."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = nodes.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    numbered = nodes.withColumn("slot", F.row_number().over(inside))
    return numbered.join(F.broadcast(offsets), ["shard", "bucket"]).withColumn("slot", (F.col("slot") - 1 + F.col("offset")).cast("long"))
