"""Word-count jobs over the text topic of the record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.session import configure
from topiclens.sources.record_log import read_records, text_topic
from topiclens.operators import words as W
from topiclens.operators import changelog as C
from topiclens.sources.tables import VersionedTable, write_table

TEXT_TOPIC = "lines.raw"
# A word's entries are ordered by offset, then timestamp, then partition.
COUNT_ORDER = ["offset", "timestamp", "partition"]
COUNTS_TOPIC = "counts.changelog"


def text_records(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC,
                 columns: list[str] | None = None) -> DataFrame:
    """Distinct records of a text topic with the given columns."""
    configure(spark)
    return text_topic(read_records(spark, base_dir), topic, columns or ["value"])


def tokenize(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """One row per token of each record of the text topic."""
    return W.tokenize(text_records(spark, base_dir, topic))


def rekey_by_word(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """Token rows keyed by the word itself."""
    return W.rekey_by_word(tokenize(spark, base_dir, topic))


def word_count(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """How often each word occurs over all records of the text topic."""
    return W.word_count(W.tokenize(text_records(spark, base_dir, topic), keep=[]))


def changelog_compacted(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC,
                        batch_seconds: int = 3600) -> DataFrame:
    """Per batch of arrivals (a fixed time slice), one running total per changed word."""
    recs = text_records(spark, base_dir, topic, ["value", "timestamp"])
    recs = recs.withColumn("batch", W.hour_batches("timestamp", batch_seconds))
    return W.changelog_compacted(W.tokenize(recs, keep=["batch"]))


def changelog_per_record(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """One update per word occurrence, counts 1..N per word."""
    return W.changelog_per_record(word_count(spark, base_dir, topic))


def count_records(spark: SparkSession, base_dir: str, topic: str = COUNTS_TOPIC) -> DataFrame:
    """Distinct records of a count changelog topic."""
    configure(spark)
    return text_topic(read_records(spark, base_dir), topic, ["key", "value", "timestamp"])


def count_topic_scan(spark: SparkSession, base_dir: str, topic: str = COUNTS_TOPIC) -> DataFrame:
    """The count changelog topic as typed ``word, count`` rows."""
    return C.count_topic_scan(count_records(spark, base_dir, topic))


def changelog_to_table(spark: SparkSession, base_dir: str, topic: str = COUNTS_TOPIC) -> DataFrame:
    """Fold the count changelog to the current count per word."""
    return C.changelog_to_table(count_records(spark, base_dir, topic))


def count_reconciliation(spark: SparkSession, base_dir: str, topic: str = TEXT_TOPIC, counts_topic: str = COUNTS_TOPIC) -> DataFrame:
    """Words whose published count differs from a recount of the text topic."""
    return C.differing_counts(changelog_to_table(spark, base_dir, counts_topic), word_count(spark, base_dir, topic))


def changelog_monotonic_check(spark: SparkSession, base_dir: str, topic: str = COUNTS_TOPIC) -> DataFrame:
    """Changelog updates whose count went down without a deletion between."""
    return C.changelog_monotonic_check(count_records(spark, base_dir, topic))


def changelog_value_check(spark: SparkSession, base_dir: str, topic: str = COUNTS_TOPIC,
                          out: str | None = None) -> DataFrame:
    """Changelog records whose value cannot be a count, written to a quarantine table."""
    return write_table(spark, C.changelog_value_check(count_records(spark, base_dir, topic)), out,
                       "changelog-quarantine")


def merge_counts_into_table(spark: SparkSession, base_dir: str, topic: str = COUNTS_TOPIC,
                            table: str | None = None) -> DataFrame:
    """Apply the count changelog to a stored count table (upsert and delete).

    The table keeps, per word, its latest applied entry (deletions included,
    as tombstones), so applying the same records again, or in several runs,
    leaves it unchanged. The visible table is the non-deleted words.
    """
    state = VersionedTable(spark, table, "count-table", key="word", order=COUNT_ORDER)
    merge_changelog(state, C.changelog_entries(count_records(spark, base_dir, topic)))
    return visible_counts(state)


def merge_changelog(state: VersionedTable, entries: DataFrame) -> str:
    """Merge changelog entries into a count state table."""
    return state.merge_latest(entries, key="word", order=COUNT_ORDER)


def visible_counts(state: VersionedTable) -> DataFrame:
    """The current counts of a count state table (deleted words left out)."""
    return state.read().where(~F.col("deleted")).select("word", "count")
