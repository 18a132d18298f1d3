"""The stored record log: one row per record of every topic.

Schema: ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp, timestamp_type int, headers
array<struct<key string, value binary>>``. A record is identified by
``(topic, partition, offset)``; an overlapping export may store the same
record twice, verbatim, so most reports first keep one row per identity.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "partition", "offset"]
SCAN_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", HEADER_TYPE),
])


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_records(spark: SparkSession, base_dir: str, name: str = "topic_log") -> DataFrame:
    """The record log as a batch DataFrame."""
    return read_table(spark, base_dir, name)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity; verbatim copies collapse to one.

    Rows that share ``(topic, partition, offset)`` are verbatim copies of one
    record, so removing equal rows over the selected columns (which must
    include the identity) is the same as keeping one row per identity. That
    form runs as a hash aggregation with no per-column buffers, instead of a
    sort-based ``first()`` over binary columns. It shuffles on the whole row,
    so even a partition that holds a third of the log spreads over all
    tasks. Select only the columns you need before calling it.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return records.distinct()


def split_topic_list(topics: str | list[str]) -> list[str]:
    """Topic names from a comma-separated list, untrimmed, first occurrence kept."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def topic_scan(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, matched exactly, with the scan columns unchanged.

    The topic filter is applied before the copy removal, so it reaches the
    Parquet reader as a pushed filter.
    """
    return distinct_records(records.where(F.col("topic") == F.lit(topic)).select(*SCAN_COLUMNS))


def multi_topic_scan(records: DataFrame, topics: str | list[str]) -> DataFrame:
    """Records of every topic in a comma-separated list, tagged by topic."""
    names = split_topic_list(topics)
    return distinct_records(records.where(F.col("topic").isin(names)).select(*SCAN_COLUMNS))


def text_topic(records: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct records of ``topic`` restricted to ``columns`` (identity kept)."""
    cols = columns or ["key", "value", "timestamp"]
    keep = RECORD_ID + [c for c in cols if c not in RECORD_ID]
    return distinct_records(records.where(F.col("topic") == F.lit(topic)).select(*keep))
