"""Turn raw documents into a training corpus, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, well-formed documents are repeated
until they reach their share of the tokens, and what remains is dealt to shards
of equal size.  Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.llm import decontamination, jobs, mixing, near_duplicates, sharding, toxicity
from featurepanel.llm.tables import stored
from featurepanel.sources.datasets import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold of their language."""
    network = jobs.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(~toxicity.is_toxic(toxicity.toxicity_score(F.col("text"), network), F.col("lang"), network))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    # Ids can be missing or repeated, so texts are told apart by their hash.
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.benchmark_matches(texts, read_table(spark, folder, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("_hash")).distinct())
    return docs.join(leaked, F.xxhash64(docs["text"]) == F.col("_hash"), "left_anti")


def mix_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, well-formed ones as often as the mix asks for."""
    narrow = stored(mixing.with_marks(docs).select("doc_id", "_mix"))
    mix = jobs.fit_quality_mix(narrow, read_table(spark, folder, "labels"))
    copies = F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("copy")
    return mix.apply(mixing.with_marks(docs)).select(*docs.columns, copies).drop("copy")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_quality),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
