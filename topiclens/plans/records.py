"""Scans, sinks, codecs and health reports over the record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import decode_utf8, encode_utf8
from topiclens.operators import consumers as C
from topiclens.operators import log_health as H
from topiclens.operators import sketches as S
from topiclens.operators import words as W
from topiclens.operators.sessions import device_sessions as device_sessions_of
from topiclens.session import configure
from topiclens.sources import record_log as R
from topiclens.sources.tables import write_table
from topiclens.sources.topics import append_counts, publish

TEXT_TOPICS = "lines.raw,envelopes.raw,messages.numbered"
NUMBERED_TOPIC = "messages.numbered"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return R.read_records(spark, base_dir)


def _distinct(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    keep = R.RECORD_ID + [c for c in columns if c not in R.RECORD_ID]
    return R.distinct_records(_log(spark, base_dir).select(*keep))


def _sizes(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Distinct records with the length of their value instead of the value, so
    that removing copies shuffles no payload."""
    sized = _log(spark, base_dir).withColumns({"value_bytes": F.length("value"), "null_key": F.col("key").isNull()})
    return R.distinct_records(sized.select(*R.RECORD_ID, "value_bytes", *columns))


def topic_scan(spark: SparkSession, base_dir: str, topic: str = "lines.raw") -> DataFrame:
    """One topic's records in the record schema."""
    return R.topic_scan(_log(spark, base_dir), topic)


def multi_topic_scan(spark: SparkSession, base_dir: str, topics: str = "lines.raw,messages.numbered") -> DataFrame:
    """Records of the topics in a comma-separated list."""
    return R.multi_topic_scan(_log(spark, base_dir), topics)


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and values as text, invalid UTF-8 replaced."""
    d = _distinct(spark, base_dir, ["key", "value"])
    return d.select(*R.RECORD_ID, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def encode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded keys and values turned back into UTF-8 bytes."""
    d = decode_records(spark, base_dir)
    return d.select(*R.RECORD_ID, encode_utf8("key").alias("key"), encode_utf8("value").alias("value"))


def audit_lines(spark: SparkSession, base_dir: str, topics: str = TEXT_TOPICS) -> DataFrame:
    """One audit line per record of the listed topics."""
    return C.audit_lines(R.multi_topic_scan(_log(spark, base_dir), topics))


def delivery_report(spark: SparkSession, base_dir: str, topic: str = NUMBERED_TOPIC) -> DataFrame:
    """Delivery line (partition, offset) of each stored record of a topic."""
    return C.delivery_report(R.topic_scan(_log(spark, base_dir), topic))


def publish_records(spark: SparkSession, base_dir: str, source: str = "lines.raw",
                    target: str = "lines.copy", partitions: int = 4, folder: str | None = None) -> DataFrame:
    """Append a source topic's records to a new topic and read it back."""
    src = R.topic_scan(_log(spark, base_dir), source)
    return publish(spark, src, target, partitions, folder)


def count_changelog_sink(spark: SparkSession, base_dir: str, topic: str = "lines.raw", target: str = "counts.changelog",
                         folder: str | None = None) -> DataFrame:
    """Append word counts to the changelog topic in ``folder``, as 8-byte
    big-endian values; returns what was added."""
    recs = R.text_topic(_log(spark, base_dir), topic, ["value"])
    counts = W.word_count(W.tokenize(recs, keep=[]))
    return append_counts(spark, counts, target, folder=folder).select("key", "value")


def dedupe_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The record log with verbatim copies removed, written as a table."""
    return write_table(spark, H.dedupe_records(_log(spark, base_dir)), out, "records-dedup")


def partition_offset_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time range, NULL keys and values."""
    return H.partition_offset_stats(_sizes(spark, base_dir, ["null_key", "timestamp"]))


def topic_hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, bytes, NULL values and distinct keys per topic and hour."""
    return H.topic_hourly_traffic(_sizes(spark, base_dir, ["key", "timestamp"]))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run of missing offsets between two stored offsets of a topic partition."""
    return H.offset_gaps(_distinct(spark, base_dir, []))


def late_records(spark: SparkSession, base_dir: str, limit_us: int = 3_600_000_000) -> DataFrame:
    """Records whose time is more than ``limit_us`` behind an earlier offset of their partition."""
    return H.late_records(_distinct(spark, base_dir, ["timestamp"]), limit_us)


def retried_sends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key/value pairs stored more than once in a topic, with their first and last time."""
    return H.retried_sends(_distinct(spark, base_dir, ["key", "value", "timestamp"]))


def invalid_utf8_records(spark: SparkSession, base_dir: str, topics: str = TEXT_TOPICS) -> DataFrame:
    """Keys and values of the text topics that are not valid UTF-8, with the first bad byte."""
    log = _log(spark, base_dir).where(F.col("topic").isin(R.split_topic_list(topics)))
    return H.invalid_utf8_records(R.distinct_records(log.select(*R.RECORD_ID, "key", "value")))


def hot_keys(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys of each topic with their share of its records."""
    return H.hot_keys(_distinct(spark, base_dir, ["key"]), k)


def message_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value size totals, mean and exact 50th/99th percentiles per topic."""
    return H.message_size_stats(_sizes(spark, base_dir, []))


def header_keys_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records carrying each header key per topic, and headers with NULL values."""
    flags = F.transform("headers", lambda h: F.when(h.isNotNull(), F.struct(h["key"].alias("key"), h["value"].isNull().alias("null_value"))))
    return H.header_keys_profile(R.distinct_records(_log(spark, base_dir).select(*R.RECORD_ID, flags.alias("headers"))))


def key_partition_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys stored in more than one partition of a topic."""
    return H.key_partition_spread(_distinct(spark, base_dir, ["key"]))


def topic_compaction(spark: SparkSession, base_dir: str, topic: str = "counts.changelog",
                     out: str | None = None) -> DataFrame:
    """Latest record per key of a topic, written as the compacted topic."""
    log = _log(spark, base_dir).where(F.col("topic") == topic)
    d = R.distinct_records(log.select(*R.RECORD_ID, "key", "value", "timestamp"))
    return write_table(spark, H.topic_compaction(d), out, f"compacted-{topic}")


def topic_catalog_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and commits for topics or partitions the catalog does not know."""
    log_parts = _distinct(spark, base_dir, []).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"))
    commit_parts = R.read_table(spark, base_dir, "offset_commits").groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"))
    catalog = R.read_table(spark, base_dir, "topic_catalog")
    return H.topic_catalog_check(log_parts, commit_parts, catalog)


def _tokens(spark: SparkSession, base_dir: str, topic: str = "lines.raw") -> DataFrame:
    return W.tokenize(R.text_topic(_log(spark, base_dir), topic, ["value"]), keep=[])


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100, topic: str = "lines.raw") -> DataFrame:
    """Words that may reach 1/k of all tokens, with estimates within 1/(10k) of the total."""
    return S.approx_top_words(_tokens(spark, base_dir, topic), k)


def approx_distinct_words(spark: SparkSession, base_dir: str, topic: str = "lines.raw") -> DataFrame:
    """Estimated number of distinct words of the text topic."""
    return S.approx_distinct(_tokens(spark, base_dir, topic), "token", name="distinct_words")


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct non-NULL keys per topic."""
    return S.approx_distinct(_distinct(spark, base_dir, ["key"]), "key", ["topic"], "distinct_keys")


def approx_size_quantiles(spark: SparkSession, base_dir: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Value-size percentiles per topic with a bounded rank error."""
    return S.approx_size_quantiles(_sizes(spark, base_dir, []), qs)


def device_sessions(spark: SparkSession, base_dir: str, topics: str = "lines.raw,envelopes.raw", limit_minutes: float = 30) -> DataFrame:
    """Each device's sessions of activity, and how long it was silent after each."""
    log = _log(spark, base_dir).where(F.col("topic").isin(R.split_topic_list(topics)))
    return device_sessions_of(R.distinct_records(log.select(*R.RECORD_ID, "key", "timestamp")), int(limit_minutes * 60_000_000))


def sample_records(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of each topic's records at ``fraction``."""
    return S.sample_records(_log(spark, base_dir), fraction, seed)
