"""The operators of this package applied to the text tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontaminate, extraction, fingerprints, language, minhash, ngram_join, packing, quality, secret_scan, shards, warc
from adpulse.llm.components import written
from adpulse.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards in a reproducible shuffled order."""
    placed = shards.shard_documents(table(spark, folder, "documents"))
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(spark, table(spark, folder, "documents"), tokenizer_file(), keep_ids=False)


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them by a hash of the id."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words shared with a benchmark item."""
    found = decontaminate.benchmark_spans(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word shingles."""
    classes, _ = ngram_join.overlap_classes(spark, table(spark, folder, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their word pairs, and which document of each to keep."""
    classes = minhash.near_copy_classes(spark, table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, a digest of their places, and all spans."""
    found = secret_scan.secret_spans(spark, table(spark, folder, "documents"))

    def named(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))

    known = F.filter("spans", lambda x: x["kind"] != secret_scan.RANDOM)
    counts = [F.expr(f"size(filter(spans, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(named(known), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprints(spark, table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to web archives and read back."""
    path = scratch_path(spark, "archives")
    warc.write_archive(spark, table(spark, folder, "pages"), path)
    records = warc.read_archive(spark, path, {"payload_bytes": lambda x: F.octet_length(x).cast("long"), "payload_digest": F.sha1})
    held = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    held = held.dropDuplicates(["refers_to"]).withColumn("_spread", F.col("refers_to"))
    # Responses refer to nothing; the second key keeps them from meeting in one task.
    records = records.withColumn("_spread", F.coalesce("refers_to", "page_id"))
    return records.join(held, ["refers_to", "_spread"], "left").select(
        "page_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from three quarters of the labels by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    features = written(spark, quality.measured(table(spark, folder, "documents")), "text-features")
    model = quality.fit(features, table(spark, folder, "labels").where(~held_out))
    return quality.scored(features, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
