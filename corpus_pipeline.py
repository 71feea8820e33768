"""Clean a document table for training and mix its sources.

Toxic documents go, one document of each group of near copies stays, passages that
earlier documents hold are cut out, documents with benchmark questions go, and the rest
is mixed to the sources' weights. Each stage works on all that the one before kept.

Rows that repeat both ``doc_id`` and ``text`` count as one document from the second stage
on. Null ids, null and empty texts, empty tables and further columns of any name pass
through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.llm import benchmarks, jaccard, mixing, passages, toxicity
from rodada.llm.queries import read
from rodada.llm.staging import staged


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text`` and ``doc_id``: here a hash that names a document even where its id can't."""
    return docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    rows = docs.select(F.struct("*").alias("row"), "text", "doc_id")
    return toxicity.score_toxicity(rows, read(spark, sf_dir, "labels"), ["row"]).where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _whole_rows(docs)
    first = jaccard.near_duplicates(rows).where("doc_id = component_id").select("doc_id")
    return rows.select("row", "doc_id").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; a document with nothing else goes.

    Characters that a cut splits go as a whole, and ``n_chars`` follows the text.
    """
    rest = passages.remove_repeats(docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row")), "row")
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    cut = rest.where("n_removed = 0 OR n_removed < n_bytes").select("row.*", text.alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    rows = _whole_rows(docs)
    leaks = benchmarks.find_leaks(rows, read(spark, sf_dir, "benchmark")).select("doc_id")
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: each document once for every pass that takes it.

    ``mix_pass`` counts the passes from 1; ``mix_words`` is how many of the document's
    words that pass takes: all of them, but for the one at the end of a source's budget.
    """
    rows = _whole_rows(docs.drop("mix_pass", "mix_words")).select(
        "row", "doc_id", F.col("row.source").alias("source"), mixing.word_count(F.col("text")).alias("size")
    )
    taken = mixing.mix_sources(rows, ["doc_id"]).where("taken > 0")
    passes = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    return taken.withColumn("mix_pass", F.explode(passes)).select(
        "row.*", "mix_pass", F.least("size", F.col("taken") - (F.col("mix_pass") - 1) * F.col("size")).alias("mix_words")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is a Parquet table in the shared checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
