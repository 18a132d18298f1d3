"""Sessions of activity per record key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_sessions(distinct: DataFrame, limit_us: int) -> DataFrame:
    """Split each key's records into sessions that are more than ``limit_us``
    apart, with the silence that follows each one.

    Records of one time slot as long as the limit always share a session. So
    they are added up per slot first, on every task, and only the slots are put
    in order: a key has at most one per ``limit_us``, however busy it is.
    """
    us = F.unix_micros("timestamp")
    slots = distinct.where(F.col("key").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        "key", F.floor(us / max(limit_us, 1)).alias("slot")).agg(
        F.min(us).alias("first"), F.max(us).alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("key").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > limit_us, F.lit(True))
    slots = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    sessions = slots.groupBy("key", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("records"))
    after = F.lead("first").over(Window.partitionBy("key").orderBy("session"))
    return sessions.select("key", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
                           "records", (after - F.col("last")).alias("silence_us"))
