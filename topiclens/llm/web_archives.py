"""Write pages to WARC archives and read them back, whatever their size.

Archives are plain Spark tables of text: one row is one WARC record. A payload
above the segment size becomes several records, numbered as the WARC standard
has it (``continuation`` records), so no task ever builds or parses a record
larger than that. Digests of segmented payloads are carried from row to row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.session import work_dir

SEGMENT_BYTES = 64 * 1024
_LINE = "\r\n"
# What begins a record; rows are cut at it. It must not be able to overlap the end
# of a payload, or Spark's line reader could miss it.
_BEGIN = "WARC/1.1\r\n"


def _field(name: str, value: Column | str) -> Column:
    """A header line; a NULL value leaves it out."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))


def _record_id(record: Column, segment: Column | None = None) -> Column:
    end = [F.lit(":"), segment.cast("string")] if segment is not None else []
    return F.concat(F.lit("<urn:uuid:"), record, *end, F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 100,
                   segment_bytes: int = SEGMENT_BYTES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page as a WARC record below ``path`` (a new folder).

    Every row gets a record id of its own, also when it repeats another row or
    has no page id. Of the rows with equal payloads of at least ``least_bytes``
    one with the smallest page id is a ``response``; the others are ``revisit``
    records that refer to it and carry no payload. A NULL page counts as empty.
    """
    # Record ids are random, so they are written down before anything refers to them.
    numbered = work_dir(pages.sparkSession, "numbered-pages")
    pages.select(F.expr("uuid()").alias("record"), F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).write.parquet(numbered)
    pages = pages.sparkSession.read.parquet(numbered)
    own = pages.select("record", "page", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.length("payload"))
    first = (own.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min(F.struct(F.col("page").isNull(), "page", "record")).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", F.col("first.record").alias("first"), F.col("first.page").alias("first_page")))
    own = own.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("record") != F.col("first"), F.lit(False)))

    # A segment also ends inside any "WARC/1.1" that the payload itself has, so
    # that what looks like a record's begin in an archive always is one.
    text = F.when(F.col("again"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    decoded = F.decode(text, "iso-8859-1")
    pieces = F.when(F.contains(text, F.lit(b"WARC/1.1")), F.split(decoded, r"(?<=WARC)(?=/1\.1)")).otherwise(F.array(decoded))
    sized = F.flatten(F.transform(pieces, lambda p: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length(p) / segment_bytes) - 1, F.lit(0)).cast("int")),
        lambda i: F.substring(p, i * segment_bytes + 1, F.lit(segment_bytes)))))
    rows = own.withColumn("pieces", sized).withColumn("segments", F.size("pieces")).select("*", F.posexplode("pieces").alias("at", "part")).drop("pieces", "payload")
    first_part, many = F.col("at") == 0, F.col("segments") > 1
    http = F.when(first_part, F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}"), _field("Content-Type", "text/html; charset=utf-8"), _field("Content-Length", F.col("bytes")), F.lit(_LINE))).otherwise("")
    kind = F.when(F.col("again"), "revisit").when(first_part, "response").otherwise("continuation")
    rows = rows.withColumn("http", http)
    header = F.concat(
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.when(first_part, _record_id(F.col("record"))).otherwise(_record_id(F.col("record"), F.col("at") + 1))),
        _field("Page-ID", F.col("page")),
        _field("WARC-Date", date),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        _field("Content-Type", F.when(first_part, "application/http; msgtype=response")),
        _field("WARC-Payload-Digest", F.when(first_part, F.concat(F.lit("sha256:"), "digest"))),
        _field("WARC-Refers-To", F.when(F.col("again"), _record_id(F.col("first")))),
        _field("Refers-To-Page-ID", F.when(F.col("again"), F.col("first_page"))),
        _field("WARC-Profile", F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Segment-Number", F.when(many, F.col("at") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first_part, _record_id(F.col("record")))),
        _field("Content-Length", F.length("http") + F.length("part")), F.lit(_LINE))
    record = F.concat(F.encode(F.concat(F.lit(f"WARC/1.1{_LINE}"), header, "http"), "utf-8"), F.encode("part", "iso-8859-1"))
    rows.select(record.cast("string").alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``, one row per record or segment:
    ``record`` (the same for all segments of a payload), ``page, segment,
    segmented, record_type, origin`` (the record that a revisit refers to),
    ``refers_to`` (its page), ``declared`` (the digest in the header) and
    ``chunk`` (payload bytes)."""
    # Nothing stands before the first record of an archive.
    raw = spark.read.option("lineSep", _BEGIN).text(path).where("value <> ''")
    own = raw.select(F.decode(F.col("value").cast("binary"), "iso-8859-1").alias("text")).withColumn("head", F.substring_index("text", _LINE * 2, 1))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r]*)", 1), F.lit(""))
    record = lambda name: F.regexp_extract(field(name), r"urn:uuid:([0-9a-f-]+)", 1)
    own = own.select(
        "text", F.length("head").alias("start"), field("WARC-Type").alias("record_type"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("segment"), field("WARC-Segment-Number").isNotNull().alias("segmented"),
        record("WARC-Record-ID").alias("record"), record("WARC-Refers-To").alias("origin"),
        field("Page-ID").cast("long").alias("page"), field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), "sha256:(.*)", 1).alias("declared"), field("Content-Length").cast("int").alias("length"))
    body = F.substring("text", F.col("start") + 5, F.col("length"))
    # The first segment begins with the HTTP header of the response.
    chunk = F.when(F.col("segment") == 1, F.substring(body, F.instr(body, _LINE * 2) + 4, F.col("length"))).otherwise(body)
    return own.select("record", "page", "segment", "segmented", "record_type", "origin", "refers_to", "declared", F.encode(chunk, "iso-8859-1").alias("chunk"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of payloads whose chunks come in order, one after the other."""
    record, page, size, digest = None, None, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([record]), pa.array([page], pa.int64()), pa.array([size], pa.int64()), pa.array([digest.hexdigest()])],
                                          names=["record", "page", "payload_bytes", "payload_digest"])

    for batch in batches:
        for own, own_page, chunk in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3)):
            if digest is None or own != record:
                if digest:
                    yield row()
                record, page, size, digest = own, own_page, 0, hashlib.sha256()
            digest.update(chunk.as_buffer())
            size += len(chunk.as_buffer())
    if digest:
        yield row()


def archive_contents(records: DataFrame) -> DataFrame:
    """One row per archived page of :func:`read_archives`: ``page_id, payload_bytes,
    payload_digest`` of the payload as read, ``record_type`` and ``refers_to``.

    A revisit has the payload of the record that it refers to. Payloads in
    several segments are followed chunk by chunk and never put together.
    """
    spark = records.sparkSession
    whole = F.col("segmented") == F.lit(False)
    spread = records.where(~whole).select("record", "page", "segment", "chunk").repartition("record").sortWithinPartitions("record", "segment")
    long = spread.mapInArrow(_digests, "record string, page long, payload_bytes long, payload_digest string")
    short = records.where(whole & (F.col("record_type") != "revisit")).select(
        "record", "page", F.length("chunk").cast("long").alias("payload_bytes"), F.sha2("chunk", 256).alias("payload_digest"))
    path = work_dir(spark, "archive-payloads")
    short.unionByName(long).write.parquet(path)
    payloads = spark.read.parquet(path)
    again = records.where("record_type = 'revisit'").select("page", "origin", "refers_to")
    return (payloads.select("page", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
            .unionByName(again.join(payloads.select(F.col("record").alias("origin"), "payload_bytes", "payload_digest"), "origin")
                         .select("page", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to")))


def archive_pages(pages: DataFrame, path: str | None = None, id_col: str = "page_id", **options) -> DataFrame:
    """Write ``pages`` to archives, below ``path`` or in a new shared folder, and
    report what reading them back gives. Ids must be whole numbers or
    NULL; repeated rows each come back."""
    path = path or work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, id_col=id_col, **options)
    return archive_contents(read_archives(pages.sparkSession, path)).withColumnRenamed("page", id_col)
