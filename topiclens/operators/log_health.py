"""Health reports over the stored record log: copies, gaps, late records,
retried sends, bad text, hot keys, sizes, headers and unknown topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.pyudf import first_bad_utf8_udf
from topiclens.functions.text import is_valid_utf8
from topiclens.operators.ordered import OFFSET_BLOCK, max_before, previous_row
from topiclens.sources.record_log import RECORD_ID

PARTITION = ["topic", "partition"]


def _block():
    return F.floor(F.col("offset") / OFFSET_BLOCK)


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record identity with every column and ``copies``.

    Copies are verbatim, so grouping by every column groups by identity;
    this keeps the aggregation hash-based.
    """
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))


def partition_offset_stats(distinct: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time
    range, NULL keys and NULL values.

    Takes distinct records with ``null_key`` and ``value_bytes`` in place of
    key and value, so that payloads need not be shuffled."""
    s = distinct.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if(F.col("value_bytes").isNull()).alias("null_values"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return s.select(*PARTITION, "records", "first_offset", "last_offset", missing.alias("missing"),
                    "min_ts", "max_ts", "null_keys", "null_values")


def offset_gaps(distinct: DataFrame) -> DataFrame:
    """Each maximal run of absent offsets between two present ones."""
    d = previous_row(distinct.select(*PARTITION, "offset"), PARTITION, ["offset"], _block(), ["offset"])
    gap = d.where(F.col("offset") - F.col("prev_offset") > 1)
    start = F.col("prev_offset") + 1
    end = F.col("offset") - 1
    return gap.select(*PARTITION, start.alias("gap_start"), end.alias("gap_end"),
                      (end - start + 1).alias("size"))


def late_records(distinct: DataFrame, limit_us: int = 3_600_000_000) -> DataFrame:
    """Records whose timestamp is more than ``limit_us`` behind the greatest
    timestamp of any earlier offset in the same partition."""
    d = distinct.select(*RECORD_ID, "timestamp", F.unix_micros("timestamp").alias("_us"))
    d = max_before(d, PARTITION, ["offset"], _block(), "_us", "_ahead")
    late = F.col("_ahead") - F.col("_us")
    return d.where(late > limit_us).select(*RECORD_ID, "timestamp", late.alias("lateness_us"))


def retried_sends(distinct: DataFrame) -> DataFrame:
    """Groups of records with equal topic, key and value bytes (NULL keys
    equal each other) stored more than once."""
    d = distinct.where(F.col("value").isNotNull())
    g = d.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return g.where(F.col("copies") > 1)


def invalid_utf8_records(distinct: DataFrame) -> DataFrame:
    """One row per (record, field) whose bytes are not valid UTF-8, with the
    index of the first bad byte.

    The validity test runs in the JVM; only the rare invalid values reach the
    Python helper that finds the index.
    """
    parts = []
    for field in ("key", "value"):
        bad = distinct.where(F.col(field).isNotNull() & ~is_valid_utf8(field))
        parts.append(bad.select(*RECORD_ID, F.lit(field).alias("field"),
                                first_bad_utf8_udf(F.col(field)).alias("first_bad")))
    return parts[0].unionByName(parts[1])


def hot_keys(distinct: DataFrame, k: int = 10, salt: int = 256) -> DataFrame:
    """The ``k`` most frequent non-NULL keys per topic, with their share of
    the topic's records.

    Key counts are ranked in two steps: the top ``k`` within each of
    ``salt`` hash slices of a topic, then the top ``k`` of those survivors,
    so no task ranks all keys of a large topic.
    """
    totals = distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    counts = distinct.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records")
    )
    order = [F.col("records").desc(), F.col("key").asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("key"), F.lit(salt)))
    w1 = Window.partitionBy("topic", "_slice").orderBy(*order)
    pre = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("topic").orderBy(*order)
    top = pre.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
    top = top.join(totals, ["topic"])
    return top.select("topic", "rank", "key", "records",
                      (F.col("records") / F.col("_all")).alias("share"))


def length_percentiles(hist: DataFrame, keys: list[str], qs: dict[str, float]) -> DataFrame:
    """From a histogram ``keys + [len, n]``: for each name -> q, the least
    length L with at least fraction q of values at most L (exact)."""
    w = Window.partitionBy(*keys).orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys)
    h = hist.withColumn("_cum", F.sum("n").over(w)).withColumn("_tot", F.sum("n").over(tot))
    return h.groupBy(*keys).agg(*[
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col("len"))).alias(name)
        for name, q in qs.items()
    ])


def message_size_stats(distinct: DataFrame) -> DataFrame:
    """Per topic: records, NULL values, total/max/mean value bytes and exact
    50th and 99th percentiles.

    Percentiles come from a histogram of value lengths (one row per distinct
    length), so they are exact without sorting a topic's values in one task.
    """
    d = distinct.select("topic", F.col("value_bytes").cast("bigint").alias("len"))
    base = d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("len").isNull()).alias("null_values"),
        F.sum("len").cast("bigint").alias("total_bytes"),
        F.max("len").alias("max_bytes"),
        F.avg("len").alias("avg_bytes"),
    )
    hist = d.where(F.col("len").isNotNull()).groupBy("topic", "len").agg(F.count(F.lit(1)).alias("n"))
    pct = length_percentiles(hist, ["topic"], {"p50_bytes": 0.5, "p99_bytes": 0.99})
    return base.join(pct, "topic", "left")


def header_keys_profile(distinct: DataFrame) -> DataFrame:
    """Per topic and header key: records carrying it and headers with a NULL value.

    Takes distinct records whose ``headers`` hold ``key`` and ``null_value``."""
    h = distinct.select(*RECORD_ID, F.explode("headers").alias("h")).where(F.col("h").isNotNull())
    per_record = h.groupBy(*RECORD_ID, F.col("h.key").alias("header_key")).agg(
        F.count_if("h.null_value").alias("_nulls")
    )
    return per_record.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_nulls").cast("bigint").alias("null_values")
    )


def key_partition_spread(distinct: DataFrame) -> DataFrame:
    """Keys stored in more than one partition of a topic."""
    d = distinct.where(F.col("key").isNotNull())
    per_part = d.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    g = per_part.groupBy("topic", "key").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"), F.sum("n").cast("bigint").alias("records")
    )
    return g.where(F.col("partitions") > 1)


def topic_compaction(distinct: DataFrame) -> DataFrame:
    """Latest record per (partition, key) of a topic; keys whose latest
    record is a deletion (NULL value) and NULL keys are left out."""
    d = distinct.where(F.col("key").isNotNull())
    latest = d.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("w")
    )
    return latest.where(F.col("w.value").isNotNull()).select(
        "topic", "partition", "key", "w.offset", "w.value", "w.timestamp"
    )


def topic_catalog_check(log_parts: DataFrame, commit_parts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(source, topic, partition) groups that the catalog does not know.

    ``log_parts`` / ``commit_parts``: ``topic, partition, rows``. The catalog
    has one row per topic; Spark broadcasts it or not, by its size.
    """
    cat = catalog.select("topic", F.col("partitions").alias("_n"))
    parts = log_parts.withColumn("source", F.lit("log")).unionByName(
        commit_parts.withColumn("source", F.lit("commits"))
    )
    j = parts.join(cat, ["topic"], "left")
    bad = F.col("_n").isNull() | (F.col("partition") < 0) | (F.col("partition") >= F.col("_n"))
    return j.where(bad).select("source", "topic", "partition", "rows")


def topic_hourly_traffic(distinct: DataFrame) -> DataFrame:
    """Per topic and UTC hour of record time: records, value bytes, NULL
    values and distinct non-NULL keys, for capacity planning."""
    hour = F.date_trunc("hour", F.col("timestamp"))
    return distinct.groupBy("topic", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if(F.col("value_bytes").isNull()).alias("null_values"),
        F.countDistinct("key").alias("distinct_keys"),
    )
