"""Consumer groups: committed positions, lag, rewinds, incremental reads,
replays in bounded rounds and audit lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.text import decode_utf8
from topiclens.operators.ordered import OFFSET_BLOCK, dense_position, previous_row

GROUP_PARTITION = ["group_id", "topic", "partition"]
PARTITION = ["topic", "partition"]


def latest_positions(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the offset of the latest commit
    (greatest commit_ts, ties to the greater offset), its time and the
    number of distinct commits. Topic names are taken as stored."""
    c = commits.distinct()
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    g = c.groupBy(*GROUP_PARTITION).agg(latest.alias("l"), F.count(F.lit(1)).alias("commits"))
    return g.select(*GROUP_PARTITION, F.col("l.committed_offset").alias("position"),
                    F.col("l.commit_ts").alias("commit_ts"), "commits")


def position_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the previous commit's in
    (commit_ts, committed_offset) order within a group partition."""
    c = commits.distinct().select(*GROUP_PARTITION, "commit_ts", "committed_offset")
    day = F.floor(F.unix_micros("commit_ts") / F.lit(86_400_000_000))
    d = previous_row(c, GROUP_PARTITION, ["commit_ts", "committed_offset"], day, ["committed_offset"])
    return d.where(F.col("committed_offset") < F.col("prev_committed_offset")).select(
        *GROUP_PARTITION, "commit_ts", "committed_offset",
        F.col("prev_committed_offset").alias("previous_offset"),
    )


def offset_histogram(distinct: DataFrame) -> DataFrame:
    """Per (topic, partition, offset block): record count and greatest offset."""
    return distinct.groupBy(*PARTITION, F.floor(F.col("offset") / OFFSET_BLOCK).alias("blk")).agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("top")
    )


def consumer_lag(positions: DataFrame, distinct: DataFrame) -> DataFrame:
    """Per committed group partition: end offset, lag and records not yet read.

    Positions take their place among the block summaries of their partition,
    where a running count tells how many records lie in later blocks. Only a
    position's own block is compared record by record.
    """
    recs = distinct.select(*PARTITION, "offset")
    pos = positions.select(*GROUP_PARTITION, "position", F.floor(F.col("position") / OFFSET_BLOCK).alias("blk"))
    whole = Window.partitionBy(*PARTITION)
    so_far = whole.orderBy("blk").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        offset_histogram(recs).unionByName(pos, allowMissingColumns=True)
        .withColumn("_above", F.coalesce(F.sum("n").over(whole) - F.sum("n").over(so_far), F.sum("n").over(whole), F.lit(0)))
        .withColumn("end_offset", F.max("top").over(whole) + 1)
        .where(F.col("group_id").isNotNull())
    )
    own = recs.withColumn("blk", F.floor(F.col("offset") / OFFSET_BLOCK)).join(pos, PARTITION + ["blk"])
    within = own.where(F.col("offset") >= F.col("position")).groupBy(*GROUP_PARTITION).agg(F.count(F.lit(1)).alias("_within"))
    return placed.join(within, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION, "position", "end_offset",
        (F.col("end_offset") - F.col("position")).alias("lag"),
        (F.col("_above") + F.coalesce("_within", F.lit(0))).cast("bigint").alias("pending"),
    )


def positions_at_time(distinct: DataFrame, since: Column) -> DataFrame:
    """Per partition: the first offset from which on a reader sees every record
    of ``since`` or later, how many records follow from there (``pending``), and
    how many of these are older (``early``). Without such a record the position
    is the end of the partition."""
    new = F.col("timestamp") >= since
    ends = distinct.groupBy(*PARTITION).agg(
        F.coalesce(F.min(F.when(new, F.col("offset"))), F.max("offset") + 1).alias("position"))
    ahead = F.col("offset") >= F.col("position")
    # One row per partition; the counts are combined on each task.
    return distinct.join(ends, PARTITION).groupBy(*PARTITION, "position").agg(
        F.count_if(ahead).alias("pending"), F.count_if(ahead & ~new).alias("early"))


def group_positions(commits: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """Group ``group``'s current position in each partition of ``topics``."""
    c = commits.where((F.col("group_id") == group) & F.col("topic").isin(topics))
    return latest_positions(c).select(*PARTITION, "position")


def incremental_scan(records: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Records at or after the group's position in their partition; every
    record of a partition the group has no position in. With ``positions``
    None (replay from the beginning) every record is returned.

    The records may hold copies; remove those from the result, which is often
    a small tail of the log.
    """
    if positions is None:
        return records
    j = records.join(positions, PARTITION, "left")
    return j.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def replay_rounds(unread: DataFrame, batch: int) -> DataFrame:
    """Assign each unread record the round that reads it when each round
    takes at most ``batch`` records per partition in offset order.

    Adds ``round`` (1-based). Positions within a partition are numbered per
    offset block and linked through block sizes, so a huge partition is
    numbered by many tasks.
    """
    d = dense_position(unread, PARTITION, ["offset"], F.floor(F.col("offset") / OFFSET_BLOCK), "_i")
    return d.withColumn("round", (F.floor(F.col("_i") / batch) + 1).cast("bigint")).drop("_i")


def commits_after(read: DataFrame, group: str) -> DataFrame:
    """What ``group`` commits after it has read these records: the next offset
    of every partition, as rows of the commit history."""
    ends = read.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("committed_offset"))
    return ends.select(F.lit(group).alias("group_id"), *PARTITION, "committed_offset", F.current_timestamp().alias("commit_ts"),
                       F.lit(None).cast("string").alias("member_id"), F.lit("").alias("metadata"))


def round_ends(rounds: DataFrame) -> DataFrame:
    """What to commit after each round: one row per round, in order, with the next
    offset of every partition that the round read."""
    ends = rounds.groupBy("round", *PARTITION).agg((F.max("offset") + 1).alias("committed_offset"))
    return ends.groupBy("round").agg(F.collect_list(F.struct(*PARTITION, "committed_offset")).alias("ends")).orderBy("round")


def replay_summary(rounds: DataFrame) -> DataFrame:
    """Per partition read: rounds, records and final position."""
    return rounds.groupBy(*PARTITION).agg(
        F.max("round").alias("rounds"),
        F.count(F.lit(1)).alias("records"),
        (F.max("offset") + 1).alias("final_position"),
    )


AUDIT_FORMAT = "Topic: %s,Key: %s,Value: %s, Offset: %d, Partition: %d"
DELIVERY_FORMAT = "sent record(key=%s value=%s) metadata(partition=%d, offset=%d)"


def audit_line() -> Column:
    """A record as one audit line; NULL key or value prints as ``null``."""
    return F.format_string(AUDIT_FORMAT, "topic", decode_utf8("key"), decode_utf8("value"), "offset", "partition")


def delivery_line() -> Column:
    """A record as one delivery line with its partition and offset."""
    return F.format_string(DELIVERY_FORMAT, decode_utf8("key"), decode_utf8("value"), "partition", "offset")


def audit_lines(records: DataFrame) -> DataFrame:
    """One audit line per record."""
    return records.select("topic", "partition", "offset", audit_line().alias("line"))


def delivery_report(records: DataFrame) -> DataFrame:
    """One delivery line per stored record."""
    return records.select("topic", "partition", "offset", delivery_line().alias("line"))


def commit_member_changes(commits: DataFrame) -> DataFrame:
    """Commits made by a different member than the previous commit of the
    same group partition (commit_ts, then offset order): hand-overs after a
    rebalance, or two members committing for one partition."""
    c = commits.distinct().select(*GROUP_PARTITION, "commit_ts", "committed_offset", "member_id")
    day = F.floor(F.unix_micros("commit_ts") / F.lit(86_400_000_000))
    d = previous_row(c, GROUP_PARTITION, ["commit_ts", "committed_offset", "member_id"], day,
                     ["member_id", "commit_ts"])
    changed = ~F.col("member_id").eqNullSafe(F.col("prev_member_id"))
    return d.where(changed & F.col("prev_commit_ts").isNotNull()).select(
        *GROUP_PARTITION, "commit_ts", "committed_offset", "member_id",
        F.col("prev_member_id").alias("previous_member_id"))
