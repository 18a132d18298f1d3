"""How long records wait until a reader group has read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.operators.ordered import OFFSET_BLOCK, max_before

GROUP_PARTITION = ["group_id", "topic", "partition"]
HOUR_US = 3_600_000_000
SECOND_US = 1_000_000


def read_delays(commits: DataFrame, distinct: DataFrame) -> DataFrame:
    """``group_id, topic, partition, offset, delay`` for every record of a
    partition that the group has commits for.

    A record is read at the first commit that is not before its timestamp and
    has passed its offset; ``delay`` counts microseconds up to there and is NULL
    without such a commit.

    For nearly all records that is the first commit at all to pass the offset,
    which one walk along the offsets finds. The others bear a time after that
    commit. For them, only the hour of their timestamp and the first later hour
    in which the group passed the offset are searched.
    """
    done = commits.select(*GROUP_PARTITION, F.col("committed_offset").alias("upto"), F.unix_micros("commit_ts").alias("at")).distinct()
    records = distinct.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("us"))
    records = records.join(done.select(GROUP_PARTITION).distinct(), ["topic", "partition"])

    # Backwards, so that the commits past an offset come before it.
    both = records.select(*GROUP_PARTITION, "us", (-F.col("offset")).alias("back"), F.lit(0).alias("commit")).unionByName(
        done.select(*GROUP_PARTITION, (-F.col("upto")).alias("back"), F.lit(1).alias("commit"), (-F.col("at")).alias("minus_at")), allowMissingColumns=True)
    both = max_before(both, GROUP_PARTITION, ["back", "commit"], F.floor(F.col("back") / OFFSET_BLOCK), "minus_at", "first")
    first = both.where("commit = 0").select(*GROUP_PARTITION, (-F.col("back")).alias("offset"), "us", (-F.col("first")).alias("at"))
    early = F.coalesce(F.col("at") < F.col("us"), F.lit(False))

    hour = lambda c: F.floor(F.col(c) / HOUR_US)
    done = done.withColumn("hour", hour("at"))
    tops = done.groupBy(*GROUP_PARTITION, "hour").agg(F.max("upto").alias("top"))
    again = first.where(early).drop("at").withColumn("own", hour("us"))
    later = F.min(F.when((F.col("hour") > F.col("own")) & (F.col("top") > F.col("offset")), F.col("hour")))
    again = again.join(tops, GROUP_PARTITION).groupBy(*GROUP_PARTITION, "offset", "us", "own").agg(later.alias("later"))
    again = again.withColumn("hour", F.explode(F.array("own", "later"))).join(done, [*GROUP_PARTITION, "hour"], "left")
    fits = (F.col("at") >= F.col("us")) & (F.col("upto") > F.col("offset"))
    again = again.groupBy(*GROUP_PARTITION, "offset", "us").agg(F.min(F.when(fits, F.col("at"))).alias("at"))
    return first.where(~early).unionByName(again).select(*GROUP_PARTITION, "offset", (F.col("at") - F.col("us")).alias("delay"))


def delay_summary(delays: DataFrame) -> DataFrame:
    """Per group and topic: records, how many are unread, and the median, 99th
    percentile (both exact) and greatest delay of the others.

    Delays are counted per second first. Only the seconds that hold a percentile
    are put in order, so no task sorts all delays of a topic.
    """
    keys = ["group_id", "topic"]
    total = delays.groupBy(*keys).agg(F.count("*").alias("records"), F.count_if(F.col("delay").isNull()).alias("unread"), F.max("delay").alias("max_us"))
    read = delays.where("delay is not null").withColumn("second", F.floor(F.col("delay") / SECOND_US))
    seconds = read.groupBy(*keys, "second").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("second"))
    seconds = seconds.withColumn("before", upto - F.col("n")).withColumn("all", F.sum("n").over(Window.partitionBy(*keys)))
    # The place of a percentile, counted from 1, rounded up.
    places = F.array(*[F.struct(F.lit(q).alias("q"), F.ceil(F.col("all") * q / 100).alias("place")) for q in (50, 99)])
    wanted = seconds.withColumn("p", F.explode(places)).where("p.place > before and p.place <= before + n")
    wanted = wanted.select(*keys, "second", "p.q", (F.col("p.place") - F.col("before")).alias("place"))
    ranked = read.join(wanted.select(*keys, "second").distinct(), [*keys, "second"], "left_semi").select(
        *keys, "second", "delay", F.row_number().over(Window.partitionBy(*keys, "second").orderBy("delay")).alias("place"))
    found = ranked.join(wanted, [*keys, "second", "place"]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == q, F.col("delay"))).alias(f"p{q}_us") for q in (50, 99)])
    return total.join(found, keys, "left").select(*keys, "records", "unread", "p50_us", "p99_us", "max_us")
