"""Order-dependent steps that stay balanced when one group is huge.

A window over ``partitionBy(topic, partition)`` would put every record of a
partition into one task, and one partition may hold a third of the log. The
helpers here cut each group into blocks of the ordering column (for example
``offset div 65536``), do the row-level work inside a block, and link the
blocks through a per-block summary that is smaller by the block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 16


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    carry: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the row just
    before this one in ``order`` within ``keys`` (NULL on the first row).

    ``block`` must be non-decreasing along ``order`` within a key.
    """
    b = "_blk"
    d = df.withColumn(b, block)
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    fields = order + [c for c in carry if c not in order]
    row = F.struct(*[F.col(c) for c in fields])
    d = d.withColumn("_prev_in", F.lag(row).over(w_in)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w_in).isNull())
    # The last row of each block comes from the same sorted window pass; the
    # block summaries are one row per block.
    last = d.where("_is_last").select(*keys, b, row.alias("_last"))
    w_blk = Window.partitionBy(*keys).orderBy(b)
    last = last.withColumn("_prev_blk", F.lag("_last").over(w_blk)).drop("_last")
    d = d.join(last, on=keys + [b], how="inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_blk"))
    for c in carry:
        d = d.withColumn(prefix + c, prev[c])
    return d.drop("_prev_in", "_prev_blk", "_is_last", b)


def max_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows in ``order`` within
    ``keys`` (NULL on the first row)."""
    b = "_blk"
    d = df.withColumn(b, block)
    w_in = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_in", F.max(value).over(w_in))
    blk = d.groupBy(*keys, b).agg(F.max(value).alias("_blk_max"))
    w_blk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.withColumn("_max_blk", F.max("_blk_max").over(w_blk)).drop("_blk_max")
    d = d.join(blk, on=keys + [b], how="inner")
    return d.withColumn(out, F.greatest("_max_in", "_max_blk")).drop("_max_in", "_max_blk", b)


def dense_position(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` within
    ``keys``, numbered without gaps (``order`` must be unique in a key)."""
    b = "_blk"
    d = df.withColumn(b, block)
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w_in) - 1)
    sizes = d.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    w_blk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(w_blk), F.lit(0))).drop("_n")
    d = d.join(sizes, on=keys + [b], how="inner")
    return d.withColumn(out, (F.col("_base") + F.col("_rn")).cast("bigint")).drop("_rn", "_base", b)
