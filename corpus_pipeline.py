"""Turns crawled documents into packed training sequences, stage by stage.

Each stage reads what the one before it wrote. All but the last return the columns
of the documents table; the last returns where every token piece goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontaminate, language, ngram_join, packing, secret_scan
from adpulse.llm.components import written
from adpulse.llm.queries import table, tokenizer_file


def _by_text(docs: DataFrame) -> DataFrame:
    """Documents named by their text, so that repeated or null ids cannot mix them up."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and those without a letter.

    Which language the network predicts does not affect what is kept. Without labelled
    texts there is no network, and the same documents are dropped.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: that with the smallest id, or of equal ids the first by a hash of the text.

    Null ids come last. A number written with every row tells rows apart, so repeated
    or null ids neither save a copy nor drop another text.
    """
    rows = written(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_id"), "_row")
    classes, _ = ngram_join.overlap_classes(spark, rows.select(name.alias("doc_id"), "text"))
    copies = written(spark, classes.where("doc_id._row <> component_id._row").select("doc_id._row"), "near-copies")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.benchmark_spans(_by_text(docs), table(spark, sf_dir, "benchmark"))
    leaks = written(spark, found.where("n_hit > 0").select(F.col("doc_id").alias("_text")).distinct(), "benchmark-leaks")
    return docs.join(leaks, F.xxhash64("text") == F.col("_text"), "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the texts by a mark; n_chars follows."""
    found = secret_scan.secret_spans(spark, _by_text(docs)).where("size(spans) > 0")
    found = written(spark, found.select(F.col("doc_id").alias("_text"), F.col("spans").alias("_spans")).dropDuplicates(["_text"]), "secret-spans")
    masked = docs.join(found, F.xxhash64("text") == F.col("_text"), "left")
    masked = masked.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(secret_scan.masked("text", "_spans")))
    return masked.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_file(), keep_ids=False)


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
