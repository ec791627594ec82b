"""Corpus jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder with the tables ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet,
applies one operator to a whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    collocations,
    decontamination,
    mixing,
    near_duplicates,
    page_text,
    quality_cotraining,
    quality_rules,
    repeated_text,
    secret_scan,
    sequence_packing,
    toxicity,
    warc_archive,
)

#: Shares of all tokens that a training mix should hold by domain, and its size as a multiple of the corpus.
#: The mix is larger than the corpus so that it repeats good documents rather than leave any out.
MIX_TARGETS, MIX_SIZE = {"good": 0.9, "poor": 0.1, "toxic": 0.0}, 1.2
#: Date that archived records carry: the table does not say when a page was fetched.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out fifth."""
    labels = table(spark, folder, "labels").where(~toxicity.held_out())
    return toxicity.fit_toxicity(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: a score from 0 to 1 and the class it predicts."""
    scores = toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by form, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    counts = [
        F.size(F.filter("known", _of_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind, *_ in secret_scan.KNOWN_FORMS
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_scan.listed(F.col("known")), 256).alias("base_sha256"),
        secret_scan.listed(F.array_sort(F.concat("known", "random"))).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def quality_domains(labels: DataFrame) -> DataFrame:
    """Domains from the labelled table: toxic, or else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rates for every document that bring the domains to ``MIX_TARGETS``."""
    rows, mixture = mixing.mix_to_targets(
        table(spark, folder, "documents"), quality_domains(table(spark, folder, "labels")), MIX_TARGETS, size=MIX_SIZE)
    shares = [F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(mixture.model.domains)]
    return rows.select("doc_id", "tokens", *shares, "rate", "copies")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is test material: words covered, items found, and the verdict."""
    found = decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=13)
    hits = found.withColumn("n_hit", decontamination.words_covered())
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def contaminated() -> F.Column:
    """A twentieth or more of the words stand in test passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its metadata."""
    labels = table(spark, folder, "labels").where(~toxicity.held_out())
    scores = quality_cotraining.score_quality(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"), "content_score", "metadata_score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression and the verdict of the quality rules for every document."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents")).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept", "ratio", "chunks_out")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc_archive.archive_round_trip(pages, date=ARCHIVE_DATE)
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cut = repeated_text.remove_repeats(table(spark, folder, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048 ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = sequence_packing.token_pieces(table(spark, folder, "documents"), vocabulary, capacity=2048)
    return sequence_packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=2048)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return collocations.mine_collocations(table(spark, folder, "documents"), least=30, top=2000)
