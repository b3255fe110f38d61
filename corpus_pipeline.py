"""Turn a folder of raw documents into a training corpus.

Each stage takes (spark, documents, folder) and returns the documents that go on. ``run``
stores every stage's result before the next one reads it, so a lost executor or a restart
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm import credentials, decontamination, mixing, near_duplicates, toxicity
from harmonia.llm.licenses import joined_words, word_count
from harmonia.llm.shared import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item. Items of fewer words, such
    as ``yes``, also occur in clean documents and drop none."""
    long_enough = word_count(joined_words(F.col("text"))) >= decontamination.WINDOW_WORDS
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark").where(long_enough))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by their kind."""
    return credentials.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with evened-out sources, languages and topics, with each document's rate.
    Documents that the mix holds several times are repeated, with ``copy`` counting from 1."""
    copy = "explode(sequence(1L, mix.copies)) AS copy"
    return mixing.mix_documents(docs).where("mix.kept").selectExpr(*docs.columns, "mix.topic", "mix.n_bytes", "mix.rate", copy)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
