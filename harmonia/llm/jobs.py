"""The named jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm import credentials, decontamination, licenses, mixing, near_duplicates, phrases, repeats, token_counts, toxicity, vector_search, whitening
from harmonia.llm.shared import table

TOKEN_LIMIT = 1024


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, and all places."""
    found = credentials.find_secrets(documents(spark, folder))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*credentials.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, credentials.KINDS), F.sha2(named(fixed), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from: those of three quarters of the documents; the rest are held out."""
    return table(spark, folder, "labels").where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels of documents that are not held out."""
    model = toxicity.learn_toxicity(documents(spark, folder), toxicity_training_labels(spark, folder))
    scored = toxicity.score_toxicity(documents(spark, folder), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.license_report(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, folder), percent=85)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere."""
    cut = repeats.without_repeated_bytes(documents(spark, folder))
    spans = F.size("removed").cast("long").alias("n_spans")
    return cut.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", spans, "kept_sha256")


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without phrases of 20 words that occurred before."""
    cut = phrases.without_repeated_phrases(documents(spark, folder))
    return cut.select("doc_id", F.col("n").alias("n_words"), "n_removed", "kept_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix with evened-out sources, languages and topics keeps."""
    return mixing.mix_documents(documents(spark, folder)).select("doc_id", "mix.*")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in a byte-level vocabulary of 50,000 entries."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(documents(spark, folder), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth one."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, by windows of ten words."""
    return decontamination.decontamination_report(documents(spark, folder), table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight strongest components of all vectors, one row per component."""
    vectors = table(spark, folder, "embeddings")
    fit = whitening.fit_whitening(vectors, components=8)
    error = whitening.identity_error(vectors, fit)
    explained = F.array(*[F.lit(float(share)) for share in fit.explained]).cast("array<double>")
    return whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
