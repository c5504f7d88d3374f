"""Web archives (WARC) written and read by Spark's text files, with records found by their lengths.

A reader that starts in the middle of an archive sees the mark of a record both where
records begin and inside payloads that quote one. Each mark is a candidate whose
lengths say where the next record must begin. Only candidates that such steps reach
from the start of the file are records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.components import written

MARK = "WARC/1.1\r\n"
#: Payloads from this size on are written once; equal ones refer to it.
LEAST_SHARED = 1000
_END = 4  # bytes of the two line ends after a payload


def write_archive(spark: SparkSession, pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record per page under ``path``; null html is an empty payload.

    Of equal payloads of at least 1000 bytes, the page with the largest page_id holds
    it and the others are revisit records without one. ``date`` stands in every record,
    so that equal tables give equal archives.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    shared = pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    pages = pages.join(written(spark, shared.where("n > 1").drop("n"), "shared-payloads"), "digest", "left")
    again = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(MARK), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]+", "%0A")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(line("WARC-Refers-To", page(F.col("holder"))), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("text/html")), line("Content-Length", F.when(again, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"), F.when(again, "").otherwise(F.col("html")), F.lit("\r\n\r"))  # the text file ends each record with the last \n
    pages.select(record.alias("value")).write.text(path)


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """What stands between marks, in file order; the same numbers come with every read."""
    return spark.read.option("lineSep", MARK).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("number"))


def _reached(spark: SparkSession, chains: DataFrame, first: DataFrame) -> DataFrame:
    """Chains that steps from each file's first chain lead to, and where they are entered.

    ``chains`` has file, chain, target and entry (the chain that its last record's
    successor lies in, and where). Pointers double their reach in every round.
    """
    while True:
        step = first.select("file", "chain").join(chains, ["file", "chain"]).where("target is not null").select("file", F.col("target").alias("chain"), "entry")
        more = written(spark, first.union(step).groupBy("file", "chain").agg(F.min("entry").alias("entry")), "reached-chains")
        if more.count() == first.count():
            return more
        far = chains.select("file", F.col("chain").alias("target"), F.col("target").alias("_target"), F.col("entry").alias("_entry"))
        chains = written(spark, chains.join(far, ["file", "target"], "left").select(
            "file", "chain", F.col("_target").alias("target"), F.col("_entry").alias("entry")), "chain-steps")
        first = more


def read_archive(spark: SparkSession, path: str, derive: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Records of the archives under ``path``: page_id, url, record_type, refers_to, digest and what ``derive`` makes of the payload.

    ``derive`` maps column names to functions of the payload (binary); by default the
    payload itself is returned. They run while the files are read, so a digest or a
    length never makes payloads move between tasks. Files that do not begin with a
    record give none; a damaged record ends its file.
    """
    derive = derive or {"payload": lambda payload: payload}
    head = F.substring_index("value", "\r\n\r\n", 1)
    rows = _stretches(spark, path).withColumn("head", head).withColumn("size", F.octet_length("value").cast("long"))
    rows = rows.withColumn("body", F.octet_length("head") + 4).withColumn("length", F.expr("try_cast(regexp_extract(head, '(?i)\\nContent-Length: *([0-9]+)', 1) as long)"))

    def field(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract("head", f"(?i)(?:^|\\n){name}: *{pattern}", 1), F.lit(""))

    def payload(text: str) -> Column:
        return F.expr(f"substring(cast({text} as binary), cast(body + 1 as int), cast(length as int))")

    rows = rows.select(
        "file", "block", "number", "size", "body", "length", field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI", "([^\\r\\n]*)").alias("url"), field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"), field("WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("digest"),
        *(make(payload("value")).alias(name) for name, make in derive.items()))
    rows = written(spark, rows, "archive-candidates")

    # Where each candidate begins, and where its lengths put the next record.
    order = Window.partitionBy("file").orderBy("block", "number")
    places = rows.select("file", "block", "number", "size", "body", "length").withColumn(
        "at", F.coalesce(F.sum(F.col("size") + len(MARK)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - len(MARK))
    places = places.where("at >= 0").withColumn("next", F.col("at") + len(MARK) + F.col("body") + F.col("length") + _END)
    # Candidates that follow each other without a gap form a chain; a quoted mark breaks it.
    broken = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True))
    places = written(spark, places.withColumn("chain", F.sum(broken.cast("int")).over(order)), "archive-places")
    ends = places.groupBy("file", "chain").agg(F.max_by("next", "at").alias("entry"))
    chains = ends.join(places.select("file", F.col("at").alias("entry"), F.col("chain").alias("target")), ["file", "entry"], "left")
    first = places.where("at = 0").select("file", "chain", F.lit(0).cast("long").alias("entry"))
    records = places.join(_reached(spark, chains.select("file", "chain", "target", "entry"), first), ["file", "chain"]).where("at >= entry and next is not null")
    records = written(spark, records.select("file", "number", "at", "next", "size", "body", "length"), "archive-records")

    whole = records.where("body + length <= size")
    out = rows.join(whole.select("number"), "number", "left_semi")
    cut = records.where("body + length > size")
    if cut.isEmpty():
        return out.select("page_id", "url", "record_type", "refers_to", "digest", *derive)
    # Payloads that quote a mark were read in parts: put them together again.
    cut = cut.select("file", F.col("number").alias("record"), F.col("at").alias("begin"), "next", "body", "length")
    parts = written(spark, places.select("file", "number", "at").join(cut, "file").where("at >= begin and at < next").select("number", "record", "body", "length"), "archive-parts")
    texts = _stretches(spark, path).select("number", "value").join(parts, "number").groupBy("record", "body", "length").agg(
        F.concat_ws(MARK, F.transform(F.array_sort(F.collect_list(F.struct("number", "value"))), lambda x: x["value"])).alias("value"))
    texts = texts.select(F.col("record").alias("number"), *(make(payload("value")).alias(name) for name, make in derive.items()))
    mended = rows.drop(*derive).join(texts, "number")
    columns = ["page_id", "url", "record_type", "refers_to", "digest", *derive]
    return out.select(columns).union(mended.select(columns))
