"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, base_dir)``. It reads the documents
the stage before has kept, and all but the last return documents with the same
columns. Documents with a null text count as empty, an empty table passes through
empty, and repeated rows count as documents of their own until near-duplicates
are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.llm.boilerplate import drop_boilerplate
from ridewatch.llm.contamination import find_passages
from ridewatch.llm.packing import pack_documents
from ridewatch.llm.quality import fit_quality, text_statistics
from ridewatch.llm.simhash import keep_one
from ridewatch.llm.tables import lookup, stored, unpacked
from ridewatch.sources.tables import read_table


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside ``row``, which holds all of them, so that no result replaces a column of the input."""
    return docs.select(F.struct("*").alias("row"), *columns)


def _with_text(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of ``row`` with the text found, and ``n_chars`` counted again where it is one of them."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(found, docs.columns, **new)


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than not, as learned from all labelled ones."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = docs.select("doc_id", "text").join(lookup(labels), "doc_id")
    model = fit_quality(stored(labelled.select("label", text_statistics(F.col("text")).alias("stats")), "statistics"))
    return docs.where(model.score(text_statistics(F.col("text"))) >= 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its documents."""
    return _with_text(drop_boilerplate(_apart(docs, "text", "source")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents; documents that were nothing else are dropped."""
    found = find_passages(_apart(docs, "doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    found = found.where("found.rest is null or found.rest <> ''").withColumn("text", F.coalesce("found.rest", "text"))
    return _with_text(found, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokens of all documents left in sequences of 4096.

    Fewer strings are remembered than by default, as the Python workers still hold
    what the stages before have loaded.
    """
    return pack_documents(docs, remembered=100_000)


STAGES = [
    ("quality", keep_quality),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read by the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
