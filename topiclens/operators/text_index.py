"""A search index over text records: where each word occurs.

The index is stored in buckets of words, sorted by word, so that a search reads
one bucket and skips most of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import tokens
from topiclens.operators.words import tokenize
from topiclens.sources.record_log import RECORD_ID

BUCKETS = 256
# Files that one bucket is spread over in a run, as a frequent word is in most records.
SLICES = 8
INDEX_SCHEMA = "word string, topic string, partition int, offset long, positions array<int>, bucket int"


def bucket_of(word: Column) -> Column:
    """The bucket that holds a word."""
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def index_rows(records: DataFrame) -> DataFrame:
    """One row per word and record it occurs in, with its positions, ascending."""
    found = tokenize(records).groupBy(*RECORD_ID, F.col("token").alias("word")).agg(F.array_sort(F.collect_list("pos")).alias("positions"))
    return found.select("word", *RECORD_ID, "positions")


def in_buckets(rows: DataFrame) -> DataFrame:
    """Index rows laid out for a table that is partitioned by ``bucket``."""
    rows = rows.withColumn("bucket", bucket_of(F.col("word")))
    slices = F.pmod(F.xxhash64(*RECORD_ID), F.lit(SLICES))
    return rows.repartition("bucket", slices).sortWithinPartitions("bucket", "word")


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The stored index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def records_with_phrase(spark: SparkSession, index: str, phrase: str) -> DataFrame:
    """Identities of the records that hold the words of ``phrase`` one after
    another; case and what stands between the words do not matter. A phrase
    without words is found nowhere."""
    words = spark.range(1).select(F.explode(F.filter(tokens(F.lit(phrase)), lambda w: w != "")).alias("word"))
    words = [tuple(r) for r in words.select("word", bucket_of(F.col("word"))).collect()]
    rows = read_index(spark, index).where(F.col("bucket").isin([b for _, b in words]) & F.col("word").isin([w for w, _ in words]))
    places = spark.createDataFrame([(w, i) for i, (w, _) in enumerate(words)], "word string, at int")
    # Where the phrase would have to begin for a word to be in its place.
    begins = rows.join(F.broadcast(places), "word").select(*RECORD_ID, "at", F.explode("positions").alias("pos"))
    begins = begins.groupBy(*RECORD_ID, (F.col("pos") - F.col("at")).alias("begin")).count()
    return begins.where(F.col("count") == len(words)).select(*RECORD_ID).distinct()
