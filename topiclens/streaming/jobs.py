"""The streaming jobs: word-count changelog, envelope unwrapping, fan-out,
entity state upsert and line ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import envelopes as E
from topiclens.operators.consumers import commits_after
from topiclens.operators import words as W
from topiclens.operators.changelog import changelog_to_table
from topiclens.sources import line_files as L
from topiclens.sources.record_log import RECORD_ID
from topiclens.sources.tables import VersionedTable, write_once
from topiclens.sources.topics import changelog_records, write_kafka
from topiclens.streaming.copies import first_arrivals


# Micro-batch interval of jobs that keep running (``once=False``).
TRIGGER_INTERVAL = "10 seconds"

_CLOSE_STATE = "spark.sql.streaming.stateStore.unloadOnCommit"


def _run(writer, checkpoint: str, once: bool = True, interval: str | None = None):
    """Start a query: process what is there and stop (``once``), or keep
    running with one micro-batch per ``interval``.

    A query that stops closes its state after each micro-batch. Executors would
    otherwise keep the memory, threads and open files of every state partition
    of jobs that have ended, until a later job finds none left. One that keeps
    running needs its state again and leaves it open.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval or TRIGGER_INTERVAL)
    # A query keeps the settings that it started with.
    conf = SparkSession.active().conf
    before = conf.get(_CLOSE_STATE, None)
    conf.set(_CLOSE_STATE, str(once).lower())
    try:
        return w.start()
    finally:
        if before is None:
            conf.unset(_CLOSE_STATE)
        else:
            conf.set(_CLOSE_STATE, before)


def unique_records(records: DataFrame, columns: list[str], dedupe: bool = True) -> DataFrame:
    """The stream's records with copies dropped (see
    :func:`topiclens.streaming.copies.first_arrivals`).

    A broker never delivers the same stored record twice to one reader, so
    pass ``dedupe=False`` for such a source to skip that state; replays of
    an exported log, which may hold copies, need it.
    """
    rows = records.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return first_arrivals(rows) if dedupe else rows


def running_counts(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Streaming word counts over all time, with no window or watermark, so
    nothing expires and no record is late."""
    return W.word_count(W.tokenize(unique_records(records, ["value"], dedupe), keep=[]))


def counts_taken_over(records: DataFrame, counts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Streaming word counts that go on from earlier ones.

    ``counts`` is a stream of ``word, count``, such as a stored table read as a
    stream: it is added up with the words of ``records`` in the same state.
    """
    words = W.tokenize(unique_records(records, ["value"], dedupe), keep=[])
    words = words.select(F.col("token").alias("word"), F.lit(1).cast("long").alias("count"))
    return words.unionByName(counts).groupBy("word").agg(F.sum("count").alias("count"))


def changelog_writer(out: str, topic: str, partitions: int, servers: str | None = None):
    """``foreachBatch`` function publishing one micro-batch of count updates
    as changelog records under ``<out>/batch=<id>``.

    A batch already committed is not written again, so a retried batch is
    harmless. Offsets rise with the batch id; within a batch they follow each
    other without gaps in every partition. With ``servers`` the stored updates
    are then sent to that broker, at least once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        first = F.lit(batch_id).cast("bigint") * F.lit(1 << 40)
        rows = changelog_records(df, topic, partitions).withColumn("offset", first + F.col("offset"))
        write_once(rows.withColumn("timestamp", F.current_timestamp()), f"{out}/batch={batch_id}")
        _send(df.sparkSession, f"{out}/batch={batch_id}", servers, topic)

    return write


def _send(spark: SparkSession, stored: str, servers: str | None, topic: str) -> None:
    """Send stored messages to a broker, if there is one."""
    if servers:
        write_kafka(spark.read.parquet(stored), servers, topic)


def start_word_count(records: DataFrame, out: str, checkpoint: str, topic: str = "counts.out",
                     partitions: int = 4, once: bool = True, dedupe: bool = True, interval: str | None = None,
                     counts: DataFrame | None = None, servers: str | None = None):
    """Start the word-count job: running counts published as a changelog
    topic, one update per changed word per micro-batch. ``counts`` are earlier
    counts to go on from, see :func:`counts_taken_over`."""
    running = running_counts(records, dedupe) if counts is None else counts_taken_over(records, counts, dedupe)
    q = running.writeStream.outputMode("update").foreachBatch(changelog_writer(out, topic, partitions, servers))
    return _run(q, checkpoint, once, interval)


def read_changelog_table(spark: SparkSession, out: str) -> DataFrame:
    """The published changelog folded to the current count per word."""
    return changelog_to_table(spark.read.parquet(out))


def changelog_updates_writer(out: str):
    """``foreachBatch`` function keeping every micro-batch's updates as they
    were emitted: ``batch, word, count``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_once(df.select("word", "count"), f"{out}/batch={batch_id}")

    return write


def start_changelog_updates(records: DataFrame, out: str, checkpoint: str, once: bool = True,
                            interval: str | None = None):
    """Start the job that keeps every micro-batch's count updates."""
    q = running_counts(records).writeStream.outputMode("update").foreachBatch(changelog_updates_writer(out))
    return _run(q, checkpoint, once, interval)


def unwrap_writer(out: str, rejects: str, strict: bool = False, ids: list[str] = RECORD_ID,
                  group: str | None = None, commits: str | None = None, servers: str | None = None, topic: str = "envelopes.lines"):
    """``foreachBatch`` function for envelope unwrapping: good envelopes to
    the output topic under their key, wrongly shaped ones to the rejects
    table (or, in strict mode, a failure), keys and rejected values as they
    came; malformed ones are dropped. ``ids`` identify a record. The positions
    reached are committed for ``group`` to the folder ``commits``; with
    ``servers`` the stored messages are sent to ``topic`` of that broker."""

    def write(df: DataFrame, batch_id: int) -> None:
        parsed = E.parse_envelopes(df, exact=True).persist()
        try:
            bad = parsed.where(~F.col("status").isin("ok", "malformed"))
            if strict and bad.limit(1).count() > 0:
                first = bad.select(*ids, "status").first()
                raise ValueError(f"rejected envelope {tuple(first)}")
            write_once(bad.select(*ids, "key", "value", "status"), f"{rejects}/batch={batch_id}")
            good = parsed.where(F.col("status") == "ok").withColumn("body", F.try_variant_get("doc", "$.Body", "array<variant>"))
            write_once(good.select(*ids, "key", E.body_text().alias("value")), f"{out}/batch={batch_id}")
            _send(df.sparkSession, f"{out}/batch={batch_id}", servers, topic)
            if group:
                write_once(commits_after(parsed, group), f"{commits}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return write


def start_unwrap(records: DataFrame, out: str, rejects: str, checkpoint: str, strict: bool = False,
                 once: bool = True, dedupe: bool = True, interval: str | None = None, **options: str | None):
    """Start the envelope-unwrapping job; for ``options`` see :func:`unwrap_writer`."""
    distinct = unique_records(records, ["key", "value"], dedupe)
    q = distinct.writeStream.outputMode("append").foreachBatch(unwrap_writer(out, rejects, strict, **options))
    return _run(q, checkpoint, once, interval)


def start_line_unwrap(keyed_lines: DataFrame, out: str, rejects: str, checkpoint: str, once: bool = True, interval: str | None = None):
    """Start envelope unwrapping over a topic of published lines, as
    :func:`start_line_ingest` writes them (each line once)."""
    lines = keyed_lines.select(*L.LINE_ID, "key", "value")
    q = lines.writeStream.outputMode("append").foreachBatch(unwrap_writer(out, rejects, ids=L.LINE_ID))
    return _run(q, checkpoint, once, interval)


def entity_writer(table: VersionedTable):
    """``foreachBatch`` function merging a micro-batch's winning entries into
    the entity state table; a stored row is replaced only by a later entry,
    so replays and resends change nothing."""

    def write(df: DataFrame, batch_id: int) -> None:
        cands = E.entity_candidates(E.good_envelopes(df))
        table.merge_latest(E.latest_per_entity(cands), key="entity_key", order=E.ENTITY_ORDER)

    return write


def start_entity_upsert(records: DataFrame, table: VersionedTable, checkpoint: str, once: bool = True,
                        interval: str | None = None):
    """Start the job that merges good envelopes' entries into the entity state table."""
    q = records.select(*RECORD_ID, "key", "value", "timestamp").writeStream.outputMode("append").foreachBatch(
        entity_writer(table))
    return _run(q, checkpoint, once, interval)


def start_line_ingest(lines: DataFrame, out: str, checkpoint: str, keyed: bool = False, sep: str = ":",
                      strict: bool = False, once: bool = True, interval: str | None = None):
    """Publish each dropped line once as a record (file sink, exactly once).

    Line identities seen before, in this or an earlier run, are dropped by
    the checkpointed de-duplication, so a file delivered again is not
    published again.
    """
    d = L.distinct_lines(lines)
    rows = L.split_keyed(d, sep, strict) if keyed else L.ingest_lines(d)
    q = rows.writeStream.outputMode("append").format("parquet").option("path", out)
    return _run(q, checkpoint, once, interval)


def per_record_counts(records: DataFrame) -> DataFrame:
    """Streaming changelog with one update per word occurrence (counts 1..N).

    Each word's running total is a Long in the streaming state; the Python
    function is called once per changed word per micro-batch. The compacted
    changelog (:func:`running_counts`) is the cheaper default.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from topiclens.functions.pyudf import PER_RECORD_SCHEMA, PER_RECORD_STATE, count_each_occurrence

    toks = W.tokenize(unique_records(records, ["value"]), keep=[]).select(F.col("token").alias("word"))
    return toks.groupBy("word").applyInPandasWithState(
        count_each_occurrence, PER_RECORD_SCHEMA, PER_RECORD_STATE, "append", GroupStateTimeout.NoTimeout)


def start_per_record_counts(records: DataFrame, out: str, checkpoint: str, once: bool = True,
                            interval: str | None = None):
    """Publish the per-occurrence changelog to a Parquet folder (exactly once)."""
    q = per_record_counts(records).writeStream.outputMode("append").format("parquet").option("path", out)
    return _run(q, checkpoint, once, interval)
