"""One-pass estimates and samples over topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.pyudf import HEAVY_SCHEMA, heavy_hitter_summary
from topiclens.sources.tables import write_table


def approx_top_words(token_rows: DataFrame, k: int = 100) -> DataFrame:
    """Words whose count may reach N/k, with estimates within e = N/(10k).

    Each partition keeps a Misra-Gries summary of 10k counters, so what is
    shuffled is bounded by 10k rows per partition whatever the vocabulary.
    Estimates never exceed the true count and fall short by less than e, so
    keeping estimates of at least N/k - e returns every word with count at
    least N/k and no word below N/k - e.
    """
    summaries = token_rows.select("token").mapInArrow(heavy_hitter_summary(10 * k), HEAVY_SCHEMA)
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est"), F.sum("tokens").alias("tokens"))
    # Stored, so that the total and the words come from one pass over the topic.
    merged = write_table(token_rows.sparkSession, merged, None, "word-summaries")
    n = merged.where(F.col("word").isNull()).agg(F.sum("tokens")).first()[0] or 0
    e = n / (10 * k)
    return merged.where(F.col("word").isNotNull() & (F.col("est") >= n / k - e)).select(
        "word", F.col("est").cast("bigint").alias("est_count")
    )


# Distinct counts are estimated per disjoint hash slice of the values and
# summed. Each slice's HyperLogLog++ sketch is small (2% relative standard
# deviation, 4,096 registers); the slices' errors are independent, so the
# sum's relative error is about 2% / sqrt(DISTINCT_SLICES) = 0.5%, well
# inside a 2% bound. The slices also spread the final sketch merges over
# DISTINCT_SLICES tasks instead of merging every partial sketch in one.
DISTINCT_SLICES = 16
SLICE_RSD = 0.02


def approx_distinct(df: DataFrame, col: str, by: list[str] | None = None, name: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values of ``col`` (per ``by``)."""
    by = by or []
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(col), F.lit(DISTINCT_SLICES)))
    per_slice = sliced.groupBy(*by, "_slice").agg(F.approx_count_distinct(col, SLICE_RSD).alias("_n"))
    total = F.coalesce(F.sum("_n"), F.lit(0)).cast("double").alias(name)
    return per_slice.groupBy(*by).agg(total) if by else per_slice.agg(total)


def approx_size_quantiles(distinct: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per topic and fraction q: a value length with rank error at most
    1/accuracy (Greenwald-Khanna sketches merged across tasks)."""
    d = distinct.where(F.col("value_bytes").isNotNull()).select("topic", F.col("value_bytes").alias("len"))
    arr = F.array(*[F.lit(float(q)) for q in qs])
    g = d.groupBy("topic").agg(F.percentile_approx("len", arr, accuracy).alias("p"))
    return g.select("topic", F.posexplode("p").alias("i", "size_bytes")).select(
        "topic", arr[F.col("i")].alias("q"), F.col("size_bytes").cast("bigint")
    )


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record with probability ``fraction``, decided by a hash of
    its identity and the seed.

    The decision does not depend on partitioning or row order, so the same
    seed always gives the same sample; copies of a record share it, so the
    filter runs before the copy removal and only kept rows are shuffled.
    """
    h = F.xxhash64("topic", "partition", "offset", F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    kept = records.where(u < F.lit(fraction))
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    return kept.select(*cols).distinct()
