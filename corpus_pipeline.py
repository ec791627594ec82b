"""Prepare a document corpus for training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept, and the folder of tables that hold labels and
test items. Its result is written and read back before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import corpus_jobs, decontamination, mixing, near_duplicates, secret_scan, toxicity
from gridcast.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, corpus_jobs.toxicity_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return near_duplicates.keep_one_of_each_group(docs, groups)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in test passages."""
    found = decontamination.find_contamination(docs, corpus_jobs.table(spark, folder, "benchmark"), window=13)
    hits = found.withColumn("n_hit", decontamination.words_covered()).where(corpus_jobs.contaminated())
    flagged = hits.select(F.col("doc_id").alias("_flagged_id"))
    return docs.join(flagged, docs["doc_id"] == flagged["_flagged_id"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mask."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the number of copies that brings the domains to their target shares, without those read 0 times.

    The domains are learned from all labelled documents. Those that earlier
    stages kept hold too few of the toxic domain to tell its words from
    others; they only say how large each domain still is.
    """
    labels = corpus_jobs.quality_domains(corpus_jobs.table(spark, folder, "labels"))
    model = mixing.fit_domains(corpus_jobs.table(spark, folder, "documents"), labels)
    present = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    _, mixture = mixing.mix_by_model(docs, model.with_shares_of(present), corpus_jobs.MIX_TARGETS, size=corpus_jobs.MIX_SIZE)
    return stage(mixture.apply(docs), "rated").where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = corpus_jobs.table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
