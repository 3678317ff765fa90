"""Corpus jobs over a folder of tables.

Each job is a function ``(spark, folder) -> DataFrame`` that applies one
operator of this subpackage to a whole table with the settings used in
production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.llm import (
    decontamination,
    knn,
    language_model,
    lexical_search,
    license_scan,
    mixing,
    near_duplicates,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    warc,
    whitening,
)
from featurepanel.sources.datasets import read_table
from featurepanel.sources.workspace import new_workspace, reliable_checkpoint

# Shares of the tokens that well-formed and other documents should have.
QUALITY_MIX = {"high": 0.9, "low": 0.1}
# Rows whose id hashes to this remainder (of 4) never train a classifier.
HELD_OUT = 2


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    shards = sharding.shard_documents(read_table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "copies"
    )


def quality_domains(labels: DataFrame) -> DataFrame:
    """The labelled table of the mix: doc_id and domain, one row per document."""
    domain = F.when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low")
    return labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(domain).alias("domain"))


def fit_quality_mix(marked: DataFrame, labels: DataFrame) -> mixing.Mix:
    """Rates that bring well-formed documents to their share of the tokens by
    repeating some of them; no document is dropped."""
    domains = quality_domains(labels)
    labelled = marked.select("doc_id", "_mix").join(domains, F.col("doc_id") == F.col("labelled_id"))
    return mixing.fit_mix(marked, mixing.fit_domains(labelled), QUALITY_MIX, least_rate=1.0)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that quality tiers reach their target
    shares: tokens, probability of the high tier, rate and whole copies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = reliable_checkpoint(mixing.with_marks(docs).drop("text"))
    mixed = fit_quality_mix(marked, read_table(spark, folder, "labels")).apply(marked)
    return mixed.select("doc_id", "mix.tokens", F.col("mix.posteriors")["high"].alias("high_quality"), "mix.rate", "mix.copies")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents: counts of the base kinds, a digest of their
    spans, and all spans as kind:start:end."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), joined(F.col("found")).alias("spans"))


def may_train(doc_id: Column) -> Column:
    """Rows from which classifiers may learn; the others test them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 != HELD_OUT, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Network:
    """The toxicity classifier, trained without the rows kept for testing."""
    return toxicity.fit_toxicity(docs, labels.where(may_train(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, with the decision at the common threshold
    (``predicted``) and at that of the document's language (``rejected``)."""
    docs = read_table(spark, folder, "documents")
    network = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", "lang", toxicity.toxicity_score(F.col("text"), network).alias("score"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        toxicity.is_toxic(F.col("score"), F.col("lang"), network).alias("rejected"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in all documents."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", license_scan.license_notices(docs).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.places").cast("long").alias("n_base"),
        F.array_min("found.places").alias("first_word"),
        F.array_max("found.places").alias("last_word"),
        F.array_join("found.phrases", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", knn.scaled_vector(F.col("embedding")).alias("vector"))
    return knn.top_k(vectors, F.col("vec_id") % 50 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives that keep each payload once, and list
    the records read back from them."""
    path = new_workspace(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), path)
    return warc.read_warc(spark, path).select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of all documents."""
    return language_model.backoff_scores(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one a row."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.whole_vector(F.col("embedding")).alias("vector")).where("vector is not null")
    model = whitening.fit_whitening(vectors, 4)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = vectors.select("vec_id", whitening.whitened(F.col("vector"), model).alias("found"))
    parts = found.select("vec_id", "found.deviation", F.posexplode("found.components").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    ``tokenizer`` is a definition file, by default byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names."""
    path = new_workspace(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)
