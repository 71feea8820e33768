"""The training-data jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.llm import (
    benchmarks, filter_audit, jaccard, language_model, mixing, passages, quality, topk, toxicity, urls, vector_codes,
)
from rodada.llm.staging import staged

# verdict, host, start of path
URL_RULES = """
    SELECT * FROM VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
    AS rules (verdict, host, path)
"""
# A training window holds this many tokens; longer documents have to be split.
TOKEN_LIMIT = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at weights 3, 1 and 2 in turn."""
    docs = read(spark, data_dir, "documents")
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(rows, ["doc_id"]).select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by host rules that its aliases share."""
    pages = read(spark, data_dir, "pages")
    return urls.judge_urls(pages, spark.sql(URL_RULES), urls.page_links(pages))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same: each one's component of near-duplicate links."""
    return jaccard.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark questions, as they are or with other numbers, names and units."""
    return benchmarks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept back for measuring a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents"), labels, ["doc_id"])
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the corpus, and a digest of what is left."""
    kept = passages.remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors closest to every hundredth one, exactly."""
    return topk.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a language model of the corpus foresees each document, beside plain word frequencies."""
    docs = read(spark, data_dir, "documents")
    scored = language_model.score_documents(docs, ~held_out("doc_id", 7, 2))
    return scored.withColumn("held_out", held_out("doc_id", 7, 2))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, learnt from three quarters of the labelled ones."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2))
    scored = quality.score_quality(read(spark, data_dir, "documents"), labels, ["doc_id"])
    return scored.select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every order, by language, with its fair share."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, labels, "lang", filter_audit.text_failures(F.col("text")), "E")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors, with the error that each vector's and each label's codes make."""
    coded, books = vector_codes.compress(read(spark, data_dir, "embeddings"))
    coded = staged(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code"), "error",
        "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
