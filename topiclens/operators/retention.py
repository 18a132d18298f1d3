"""Which records of a topic stay under its cleanup policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.sources.record_log import RECORD_ID

PARTITION = ["topic", "partition"]


def retained_records(records: DataFrame, catalog: DataFrame, now: str, default_ms: int) -> DataFrame:
    """The records that stay at time ``now`` (UTC), with all their columns.

    Policy ``delete`` cuts each partition at its first record that is young
    enough, so an old record behind a young one stays and no gap opens. A
    negative retention keeps everything, a missing one counts as ``default_ms``.
    Policy ``compact`` keeps the last record of each key unless it is a deletion.
    Topics that the catalog does not name, or with another policy, stay whole.

    Copies of a record may be among the rows: they share its fate. What stays is
    decided from identities, keys and times; payloads are only read once.
    """
    keep_ms = F.coalesce("retention_ms", F.lit(default_ms)).cast("decimal(38,0)")
    oldest = F.unix_micros(F.to_timestamp(F.lit(now))) - keep_ms * 1000
    rules = catalog.groupBy("topic").agg(F.max(F.struct("cleanup_policy", "retention_ms")).alias("r")).select("topic", "r.*")
    rules = rules.select("topic", F.col("cleanup_policy").alias("_policy"), F.when(keep_ms >= 0, oldest).alias("_oldest"))
    ruled = records.join(rules, "topic", "left")

    young = F.coalesce(F.unix_micros("timestamp") >= F.col("_oldest"), F.lit(True))
    cuts = ruled.where("_policy = 'delete'").groupBy(*PARTITION).agg(F.min(F.when(young, F.col("offset"))).alias("_cut"))
    last = ruled.where("_policy = 'compact' and key is not null").groupBy(*PARTITION, "key").agg(
        F.max(F.struct("offset", F.col("value").isNotNull().alias("holds"))).alias("w"))
    last = last.where("w.holds").select(*PARTITION, F.col("w.offset").alias("offset"))

    whole = ruled.where("_policy is null or _policy not in ('delete', 'compact')").select(records.columns)
    recent = ruled.where("_policy = 'delete'").join(cuts, PARTITION).where("offset >= _cut").select(records.columns)
    latest = ruled.where("_policy = 'compact'").join(last, RECORD_ID, "left_semi").select(records.columns)
    return whole.unionByName(recent).unionByName(latest)
