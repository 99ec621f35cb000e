"""The corpus operations applied to whole tables of one folder, as functions of ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.llm import archive
from ridewatch.llm.boilerplate import drop_boilerplate
from ridewatch.llm.contamination import find_passages
from ridewatch.llm.infilling import rearrange, restored
from ridewatch.llm.language import fit_languages
from ridewatch.llm.overlap import overlapping_documents
from ridewatch.llm.packing import pack_documents
from ridewatch.llm.quality import fit_quality, text_statistics
from ridewatch.llm.repeats import drop_repeats
from ridewatch.llm.search import top_matches
from ridewatch.llm.simhash import near_duplicates
from ridewatch.llm.tables import stored
from ridewatch.llm.urls import judge_urls
from ridewatch.session import run_dir
from ridewatch.sources.tables import read_table


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def site_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines its source repeats on many documents."""
    docs = read_table(spark, base_dir, "documents")
    return drop_boilerplate(docs).select("doc_id", "source", "text", "lines", "lines_removed")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once.

    A character that a cut has split shows as the replacement character in ``text``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    left = drop_repeats(docs)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return left.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by URL rules and by the pages it stands for."""
    pages = read_table(spark, base_dir, "pages")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, base_dir, "benchmark")).select("doc_id", "found.*")
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4096."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from the web archives written of all pages."""
    archives = archive.archive_pages(read_table(spark, base_dir, "pages"), run_dir(spark, "warc"))
    return archive.read_archives(archives, payloads=False).drop("payload")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth."""
    return top_matches(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    docs = stored(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")), "statistics")
    docs = docs.withColumn("held_out", held_out("doc_id", 3, 1))
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs.where("not held_out").join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the output and of the text restored from it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    made = rearrange(docs).select("doc_id", "infilling.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(restored(F.col("output"), F.col("form")), "UTF-8"), 256).alias("restored_sha256"),
    )


def overlapping_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of word triples and its group of documents that share nine tenths of them."""
    return overlapping_documents(read_table(spark, base_dir, "documents"))
