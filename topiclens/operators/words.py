"""Word tokens and word counts over a text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.text import decode_utf8, tokens
from topiclens.operators.keyed import rekey

# Counts of one word are emitted in slices of this many so that a very
# frequent word spreads over many tasks.
COUNT_SLICE = 1 << 16


def tokenize(records: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns (the record identity by
    default), ``pos`` (0-based) and ``token``.

    The value is decoded as UTF-8 with replacement, lower-cased with the full
    Unicode mapping and split as described in :func:`tokens`.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    return records.select(*keep, F.posexplode(tokens(decode_utf8(value))).alias("pos", "token"))


def rekey_by_word(token_rows: DataFrame) -> DataFrame:
    """Make the token both key and value of each token row, ready to group."""
    rows = token_rows.withColumnRenamed("token", "value").drop("key")
    return rekey(rows, F.col("value")).select(
        *[c for c in token_rows.columns if c not in ("token", "key")], "key", "value")


def count_by_key(rows: DataFrame, key: str = "key", name: str = "word") -> DataFrame:
    """Number of rows per key (partial counts are combined before the shuffle)."""
    return rows.groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("count"))


def word_count(token_rows: DataFrame) -> DataFrame:
    """``word, count`` over all token rows; the empty token is a word."""
    return count_by_key(token_rows, "token", "word")


def hour_batches(ts: str = "timestamp", seconds: int = 3600):
    """Start of the fixed-length batch (``seconds`` long) holding ``ts``."""
    micros = F.unix_micros(F.col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def changelog_compacted(token_rows: DataFrame, batch: str = "batch") -> DataFrame:
    """Per batch, one update per word that occurred in it, carrying its
    running total: ``batch, word, count``.

    The counts are combined per ``(batch, word)`` before the running sum, so
    the window only sees one row per batch and word, however frequent the
    word is.
    """
    per_batch = token_rows.groupBy(batch, F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("word").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(batch, "word", F.sum("n").over(w).cast("bigint").alias("count"))


def changelog_per_record(counts: DataFrame) -> DataFrame:
    """One update per occurrence: a word counted N times gets counts 1..N.

    Built from the final counts: each word is cut into slices of
    ``COUNT_SLICE`` counts, the slices are spread over the cluster, and each
    slice expands to its run of counts, so no task holds a whole word.
    """
    slices = counts.select(
        "word",
        "count",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("count") - 1) / COUNT_SLICE))).alias("slice"),
    ).repartition("word", "slice")
    lo = F.col("slice") * COUNT_SLICE + 1
    hi = F.least(F.col("count"), (F.col("slice") + 1) * COUNT_SLICE)
    return slices.select("word", F.explode(F.sequence(lo, hi)).alias("count"))
