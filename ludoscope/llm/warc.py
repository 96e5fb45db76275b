"""Write web pages to WARC archives and read archives back.

Archives are written and read by Spark's text source, so any file system will
do and large files are read by many tasks. The reader cuts files at every
record magic, also where a payload merely contains one. Each piece that looks
like a record names its successor: its own offset, header and stated length. Only
records on the chain of successors from the start of the file are real. Stretches
in which each piece names the next are taken as one link, and pointer jumping
follows the links, doubling its reach every round.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoscope.session import fresh_dir, stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Equal payloads from this many bytes on are stored once.
REVISIT_BYTES = 1000


def write_warc(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    The payload is the html in UTF-8 (null: empty). Of rows with equal payloads of
    REVISIT_BYTES or more, those with the largest page_id become responses, the
    others revisits that refer to it. Ids may be null or repeated.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha1("html"))
    repeated = stored(rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
        .where("least < refers_to").drop("least"), "repeated")
    marked = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(False))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    head = F.concat_ws(
        "\r\n", F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")), F.lit(f"WARC-Date: {date}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes"))))
    # The writer ends every row with a line feed, the last byte of a record's end.
    marked.select(F.concat(F.lit(MAGIC), head, F.lit(END), F.when(revisit, "").otherwise(F.col("html")),
                           F.lit(END[:-1])).alias("value")).write.option("lineSep", "\n").text(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic, with its file, split and place in the order of reading."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value")


def _payload() -> Column:
    return F.expr("substring(CAST(value AS binary), body + 1, int(length))")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Each magic's offset in its file, header, and the offset of the record after it.

    digest is null if the payload doesn't end where the header says.
    """
    stated = F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length: *([0-9]{1,9})(?:\r\n|$)", 1)
    cut = _read(spark, path).withColumn("head", F.substring_index("value", END, 1)) \
        .withColumn("length", F.when(stated != "", stated).cast("long")) \
        .withColumn("size", F.octet_length("value")) \
        .withColumn("body", F.octet_length("head") + len(END))
    whole = F.col("size") == F.col("body") + F.col("length") + len(END)
    pieces = stored(cut.select("file", "split", "place", "size", "body", "length", "head",
                               F.when(whole, F.sha1(_payload())).alias("digest")), "pieces")
    step = F.col("size") + len(MAGIC)
    splits = pieces.groupBy("file", "split").agg(F.sum(step).alias("bytes")) \
        .withColumn("before", F.sum("bytes").over(Window.partitionBy("file").orderBy("split"))
                    - F.col("bytes")).drop("bytes")
    inside = F.sum(step).over(Window.partitionBy("file", "split").orderBy("place")) - step
    placed = pieces.withColumn("inside", inside).join(splits, ["file", "split"]) \
        .withColumn("offset", F.col("before") + F.col("inside") - len(MAGIC)) \
        .withColumn("next", F.col("offset") + len(MAGIC) + F.col("body") + F.col("length") + len(END))
    # The text before a file's first magic is no record.
    return stored(placed.where("offset >= 0").drop("before", "inside", "size"), "offsets")


def reachable(links: DataFrame) -> DataFrame:
    """The (file, offset) rows of ``links`` (file, offset, next) on the chain from offset 0."""
    order = Window.partitionBy("file").orderBy("offset")
    known = links.select("file", "offset", "next")
    jumps = known.withColumn("follows", F.lead("offset").over(order)) \
        .where("next IS NOT NULL AND NOT next <=> follows") \
        .select("file", F.col("next").alias("offset"), F.lit(True).alias("entered")).distinct()
    # A run ends where the next piece isn't named or is entered from elsewhere.
    runs = stored(known.join(jumps, ["file", "offset"], "left").withColumn(
        "run", F.sum(F.when(F.col("entered") | ~F.lag("next").over(order).eqNullSafe(F.col("offset")), 1)
                     .otherwise(0)).over(order)), "runs")
    hops = runs.groupBy("file", "run").agg(F.min("offset").alias("at"),
                                           F.max_by("next", "offset").alias("next"))
    starts = hops.select("file", "at")
    hops = stored(hops.select("file", "at", "next").join(
        starts.withColumnRenamed("at", "next"), ["file", "next"]), "hops")
    found = stored(starts.where("at = 0"), "found")
    count = found.count()
    while True:
        found = stored(found.unionByName(found.join(hops, ["file", "at"]).select(
            "file", F.col("next").alias("at"))).distinct(), "found")
        before, count = count, found.count()
        if count == before:
            break
        hops = stored(hops.join(hops.select("file", F.col("at").alias("next"), F.col("next").alias("far")),
                                ["file", "next"]).select("file", "at", F.col("far").alias("next")), "hops")
    heads = runs.groupBy("file", "run").agg(F.min("offset").alias("at")).join(found, ["file", "at"])
    return runs.join(heads.select("file", "run"), ["file", "run"]).select("file", "offset")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed archives below ``path``.

    Returns record_id, record_type, refers_to, payload_bytes and payload_digest
    (SHA-1), both of the payload as stored. Records after a damaged one, which no
    longer names its successor, are not returned.
    """
    pieces = _pieces(spark, path)
    order = Window.partitionBy("file").orderBy("offset")
    owned = pieces.join(reachable(pieces).withColumn("record", F.col("offset")),
                        ["file", "offset"], "left") \
        .withColumn("owner", F.last("record", ignorenulls=True).over(order))
    records = stored(owned, "records")
    found = records.where("record IS NOT NULL AND digest IS NOT NULL").select("head", "length", "digest")
    apart = records.where("record IS NOT NULL AND digest IS NULL").select("file", "owner")
    if not apart.isEmpty():
        # A payload with a magic in it: read its pieces again and join them.
        parts = _read(spark, path).join(
            records.drop("head", "digest").join(apart, ["file", "owner"]), ["file", "split", "place"])
        joined = parts.groupBy("file", "owner").agg(
            F.min_by("body", "offset").alias("body"), F.min_by("length", "offset").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts")) \
            .withColumn("value", F.array_join("parts.value", MAGIC))
        found = found.unionByName(joined.select(
            F.substring_index("value", END, 1).alias("head"), "length",
            F.sha1(_payload()).alias("digest")))

    def field(name: str, value: str = r"([^\r]*)") -> Column:
        text = F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *{value}", 1)
        return F.when(text != "", text)

    return found.select(
        field("WARC-Record-ID", "<([^>]*)>").alias("record_id"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<([^>]*)>").alias("refers_to"),
        F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        field("WARC-Payload-Digest", "sha1:([0-9a-f]*)").alias("stated_digest"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record.

    A revisit has the size and digest of the payload that it refers to.
    """
    path = fresh_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(name: str) -> Column:
        return F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")

    records = stored(read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "stated_digest"), "pages")
    responses = records.where("record_type = 'response'")
    targets = responses.groupBy(F.col("page_id").alias("refers_to"),
                                F.col("payload_digest").alias("stated_digest")) \
        .agg(F.first("payload_bytes").alias("full_bytes"))
    revisits = records.where("record_type = 'revisit'").join(targets, ["refers_to", "stated_digest"]) \
        .select("page_id", F.col("full_bytes").alias("payload_bytes"),
                F.col("stated_digest").alias("payload_digest"), "record_type", "refers_to")
    return responses.drop("stated_digest").unionByName(revisits)
