"""Streaming jobs run over the stored record log.

Each function starts its streaming queries on fresh checkpoint and output
folders under the checkpoint root, runs them until the input present at the
start is processed (``availableNow``), and returns the published output read
back as a table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.functions.text import decode_utf8, encode_utf8
from topiclens.operators import consumers as C
from topiclens.operators import envelopes as E
from topiclens.operators import words as W
from topiclens.operators.changelog import changelog_to_table
from topiclens.plans.consumers import with_saved_commits
from topiclens.session import configure, work_dir
from topiclens.sources.record_log import RECORD_ID, distinct_records, read_records, read_table, text_topic
from topiclens.sources.tables import VersionedTable, list_dirs, path_exists, write_once
from topiclens.sources.topics import changelog_records, count_changelog
from topiclens.streaming import jobs as J
from topiclens.streaming.sources import land_arrivals, record_stream, table_files

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

KEYED_LINE_SCHEMA = "file_name string, line_no long, key string, value string"


def _paired(spark: SparkSession, out: str | None, checkpoint: str | None, name: str) -> tuple[str, str]:
    """The output folder of a job and the checkpoint that belongs to it.

    A later call with the same ``out`` goes on where the last one stopped, so
    new input is taken up and nothing is written twice.
    """
    out = out or work_dir(spark, name)
    return out, checkpoint or f"{out.rstrip('/')}.checkpoint"


def _log_stream(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return record_stream(spark, table_files(base_dir, "topic_log"), [topic])


def _counts_from(spark: SparkSession, out: str) -> DataFrame:
    t = J.read_changelog_table(spark, out)
    return t.select("word", "count")


def word_count_job(spark: SparkSession, base_dir: str, topic: str = "lines.raw",
                   out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the text topic, publish running counts as a changelog topic
    (key = word bytes, value = 8-byte count) and return it folded to the
    current count per word."""
    out, ckpt = _paired(spark, out, checkpoint, "counts-topic")
    J.start_word_count(_log_stream(spark, base_dir, topic), out, ckpt).awaitTermination()
    return _counts_from(spark, out)


def running_count(spark: SparkSession, base_dir: str, topic: str = "lines.raw") -> DataFrame:
    """Word counts kept in checkpointed streaming state; the final table."""
    return word_count_job(spark, base_dir, topic)


def _text_records(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    configure(spark)
    return read_records(spark, base_dir).where(F.col("topic") == topic)


def resumed_count(spark: SparkSession, base_dir: str, topic: str = "lines.raw",
                  cut: str = "2026-03-06 00:00:00") -> DataFrame:
    """Run the word count over records before ``cut``, stop it, restart it
    on the same checkpoint once the rest has arrived, and return the final
    counts."""
    landing = work_dir(spark, "landing")
    out = work_dir(spark, "counts-topic")
    ckpt = work_dir(spark, "word-count-ckpt")
    recs = _text_records(spark, base_dir, topic)
    first = F.col("timestamp") < F.to_timestamp(F.lit(cut))
    land_arrivals(recs, landing, first, [True])
    J.start_word_count(record_stream(spark, landing), out, ckpt).awaitTermination()
    land_arrivals(recs, landing, first, [False])
    J.start_word_count(record_stream(spark, landing), out, ckpt).awaitTermination()
    return _counts_from(spark, out)


def changelog_stream_updates(spark: SparkSession, base_dir: str, topic: str = "lines.raw") -> DataFrame:
    """The live changelog as micro-batches commit, one arrival per day of
    records: ``batch, word, count`` with every intermediate update."""
    landing = work_dir(spark, "landing")
    out = work_dir(spark, "updates")
    ckpt = work_dir(spark, "updates-ckpt")
    # One scan of the log parts it by day, so that each arrival reads its own day only.
    by_day = work_dir(spark, "records-by-day")
    recs = _text_records(spark, base_dir, topic).withColumn("day", F.coalesce(F.to_date("timestamp").cast("string"), F.lit("none")))
    recs.write.partitionBy("day").parquet(by_day)
    for folder in sorted(list_dirs(spark, by_day)):
        if folder.startswith("day="):
            spark.read.parquet(f"{by_day}/{folder}").write.mode("append").parquet(landing)
            J.start_changelog_updates(record_stream(spark, landing), out, ckpt).awaitTermination()
    if not list_dirs(spark, out):
        return spark.createDataFrame([], "batch long, word string, count long")
    return spark.read.parquet(out).select(F.col("batch").cast("bigint"), "word", "count")


def envelope_unwrap_job(spark: SparkSession, base_dir: str, topic: str = "envelopes.raw",
                        strict: bool = False, out: str | None = None, rejects: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream envelopes; publish each good one's Body lines under its key;
    wrongly shaped ones go to the rejects table (strict mode fails)."""
    out, ckpt = _paired(spark, out, checkpoint, "unwrapped")
    rejects = rejects or f"{out.rstrip('/')}.rejects"
    J.start_unwrap(_log_stream(spark, base_dir, topic), out, rejects, ckpt, strict).awaitTermination()
    return spark.read.parquet(out).select(*RECORD_ID, decode_utf8("key").alias("key"), "value")


def envelope_lines_topic_scan(spark: SparkSession, base_dir: str, topic: str = "envelopes.raw", out: str | None = None) -> DataFrame:
    """The messages that :func:`envelope_unwrap_job` published, one row per line."""
    messages = envelope_unwrap_job(spark, base_dir, topic, out=out)
    lines = messages.select(*RECORD_ID, "key", F.posexplode(F.split("value", "\n")).alias("_at", "line"))
    return lines.select(*RECORD_ID, (F.col("_at") + 1).alias("line_no"), "key", "line")


def count_takeover_job(spark: SparkSession, base_dir: str, topic: str = "lines.raw", counts_topic: str = "counts.changelog",
                       group: str = "word-counter", state: str | None = None) -> DataFrame:
    """Go on with the word counts of an earlier deployment: its changelog gives
    the counts so far, its committed positions the records still to count.

    ``state`` is the job's folder: ``published`` holds the changed counts of
    each run, ``ends`` how far each run reads, ``commits`` the new positions. A
    run is named after the positions it starts from, so one that died is
    finished by the next call, over the same records. Without new records
    nothing is written.
    """
    configure(spark)
    root = state or work_dir(spark, "count-takeover")
    ids_and_value = [*RECORD_ID, "value"]
    log = read_records(spark, base_dir)
    commits = with_saved_commits(spark, read_table(spark, base_dir, "offset_commits"), f"{root}/commits")
    positions = C.group_positions(commits, group, [topic])
    # One row per partition of the topic.
    start = sorted(tuple(r) for r in positions.collect())
    run = f"run={hashlib.sha256(repr((group, topic, start)).encode()).hexdigest()[:16]}"

    def changelog() -> DataFrame:
        stored = text_topic(log, counts_topic, ["key", "value", "timestamp"])
        if list_dirs(spark, f"{root}/published"):
            stored = stored.unionByName(spark.read.parquet(f"{root}/published").select(stored.columns))
        return stored

    new = C.incremental_scan(log.where(F.col("topic") == topic).select(*ids_and_value), positions)
    if not path_exists(spark, f"{root}/ends/{run}/_SUCCESS"):
        if new.isEmpty():
            return changelog_to_table(changelog())
        write_once(C.commits_after(new, group), f"{root}/ends/{run}")
    ends = spark.read.parquet(f"{root}/ends/{run}")
    if not path_exists(spark, f"{root}/published/{run}/_SUCCESS"):
        upto = new.join(ends.select("topic", "partition", "committed_offset"), ["topic", "partition"])
        upto = upto.where(F.col("offset") < F.col("committed_offset")).select(*ids_and_value)
        added = W.word_count(W.tokenize(distinct_records(upto), keep=[])).withColumnRenamed("count", "_new")
        counts = added.join(changelog_to_table(changelog()), "word", "left").select(
            "word", (F.coalesce("count", F.lit(0)) + F.col("_new")).alias("count"))
        # Behind every stored update, so that the new ones are the latest.
        first = changelog().agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
        rows = changelog_records(counts, counts_topic, 4).withColumn("offset", F.col("offset") + first)
        write_once(rows.withColumn("timestamp", F.current_timestamp()), f"{root}/published/{run}")
    ends.write.mode("append").parquet(f"{root}/commits")
    return changelog_to_table(changelog())


def _positions_at_start(spark: SparkSession, base_dir: str, group: str, topic: str, root: str) -> DataFrame:
    """The group's positions when a job first started; a restart finds the same."""
    if not path_exists(spark, f"{root}/start/_SUCCESS"):
        write_once(C.group_positions(read_table(spark, base_dir, "offset_commits"), group, [topic]), f"{root}/start")
    return spark.read.parquet(f"{root}/start")


def count_takeover_stream(spark: SparkSession, base_dir: str, topic: str = "lines.raw", counts_topic: str = "counts.changelog",
                          group: str = "word-counter", state: str | None = None) -> DataFrame:
    """Take over the word counts of an earlier deployment with a stream: it
    starts from the counts in its changelog and reads on from its positions.

    ``state`` is the job's folder. A later call with it goes on where the last
    one stopped.
    """
    configure(spark)
    root = state or work_dir(spark, "count-takeover-stream")
    start = _positions_at_start(spark, base_dir, group, topic, root)
    if not path_exists(spark, f"{root}/counts-at-start/_SUCCESS"):
        stored = text_topic(read_records(spark, base_dir), counts_topic, ["key", "value", "timestamp"])
        write_once(changelog_to_table(stored).select("word", "count"), f"{root}/counts-at-start")
    counts = spark.readStream.schema("word string, count long").parquet(f"{root}/counts-at-start")
    records = C.incremental_scan(_log_stream(spark, base_dir, topic), start)
    J.start_word_count(records, f"{root}/published", f"{root}/checkpoint", counts_topic, counts=counts).awaitTermination()
    return _counts_from(spark, f"{root}/published")


def envelope_takeover_job(spark: SparkSession, base_dir: str, topic: str = "envelopes.raw", group: str = "envelope-unwrapper",
                          state: str | None = None) -> DataFrame:
    """Take over envelope unwrapping from an earlier deployment, from the
    positions that its reader group saved.

    ``state`` is the job's folder: ``unwrapped`` holds the messages, ``rejects``
    the wrongly shaped envelopes, ``commits`` the group's new positions. A later
    call with it goes on where the last one stopped.
    """
    configure(spark)
    root = state or work_dir(spark, "envelope-takeover")
    records = C.incremental_scan(_log_stream(spark, base_dir, topic), _positions_at_start(spark, base_dir, group, topic, root))
    J.start_unwrap(records, f"{root}/unwrapped", f"{root}/rejects", f"{root}/checkpoint", group=group, commits=f"{root}/commits").awaitTermination()
    return spark.read.parquet(f"{root}/unwrapped").select(*RECORD_ID, "key", "value")


def broker_publish_job(spark: SparkSession, base_dir: str, servers: str | None = None, text: str = "lines.raw", envelopes: str = "envelopes.raw",
                       counts_topic: str = "counts.changelog", lines_topic: str = "envelopes.lines", state: str | None = None) -> DataFrame:
    """Stream word counts and unwrapped envelopes out to two topics of a broker.

    Every message is stored below ``state`` first and sent from there, so that a
    batch sent again after a failure is the same batch. Without ``servers``
    messages are stored only. Each stream has its own checkpoint. Returns the
    messages, of each word's counts the last.
    """
    root = state or work_dir(spark, "broker-publish")
    running = [
        J.start_word_count(_log_stream(spark, base_dir, text), f"{root}/counts", f"{root}/counts.checkpoint", counts_topic, servers=servers),
        J.start_unwrap(_log_stream(spark, base_dir, envelopes), f"{root}/lines", f"{root}/rejects", f"{root}/lines.checkpoint",
                       servers=servers, topic=lines_topic)]
    for query in running:
        query.awaitTermination()
    counts = count_changelog(_counts_from(spark, f"{root}/counts")).withColumn("topic", F.lit(counts_topic))
    lines = spark.read.parquet(f"{root}/lines").select(F.lit(lines_topic).alias("topic"), "key", encode_utf8("value").alias("value"))
    return lines.unionByName(counts)


def fan_out_job(spark: SparkSession, base_dir: str, topic: str = "envelopes.raw", out: str | None = None) -> DataFrame:
    """Word count and envelope unwrapping on the same topic at once, each
    with its own checkpoint below ``out``, so each sees every record."""
    root = out or work_dir(spark, "fan-out")
    counts_out, counts_ckpt = _paired(spark, f"{root}/counts", None, "")
    unwrap_out, unwrap_ckpt = _paired(spark, f"{root}/unwrapped", None, "")
    rejects = f"{root}/rejects"
    q1 = J.start_word_count(_log_stream(spark, base_dir, topic), counts_out, counts_ckpt)
    q2 = J.start_unwrap(_log_stream(spark, base_dir, topic), unwrap_out, rejects, unwrap_ckpt)
    q1.awaitTermination()
    q2.awaitTermination()
    wc = _counts_from(spark, counts_out).select(
        F.lit("word_count").alias("job"), "word", "count",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("value"))
    uw = spark.read.parquet(unwrap_out).select(
        F.lit("envelope").alias("job"), F.lit(None).cast("string").alias("word"),
        F.lit(None).cast("bigint").alias("count"), "partition", "offset", "value")
    return wc.unionByName(uw)


def entity_state_upsert_job(spark: SparkSession, base_dir: str, topic: str = "envelopes.raw",
                            table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream envelopes and merge each micro-batch's entries into the
    current-state table per entity."""
    table, ckpt = _paired(spark, table, checkpoint, "entity-state")
    state = VersionedTable(spark, table, "entity-state", key="entity_key", order=E.ENTITY_ORDER)
    J.start_entity_upsert(_log_stream(spark, base_dir, topic), state,
                          ckpt).awaitTermination()
    return state.read().select(*E.ENTITY_COLUMNS)


def dropped_envelopes_job(spark: SparkSession, base_dir: str, sep: str = ":", state: str | None = None) -> DataFrame:
    """Take dropped files of keyed JSON envelopes to unwrapped messages, in two
    streaming stages that share a topic.

    ``state`` is the job's folder: ``lines`` is the input topic, one record for
    each line; ``unwrapped`` the output topic and ``rejects`` the wrongly shaped
    envelopes. Each stage has its own checkpoint there, so after a stop, in
    either stage or between them, a later call goes on without losing or
    repeating a message, and takes up files dropped since.
    """
    root = state or work_dir(spark, "dropped-envelopes")
    keyed_line_ingest_job(spark, base_dir, sep, out=f"{root}/lines")
    lines = spark.readStream.schema(KEYED_LINE_SCHEMA).parquet(f"{root}/lines")
    J.start_line_unwrap(lines, f"{root}/unwrapped", f"{root}/rejects", f"{root}/unwrapped.checkpoint").awaitTermination()
    if not list_dirs(spark, f"{root}/unwrapped"):
        return spark.createDataFrame([], KEYED_LINE_SCHEMA)
    return spark.read.parquet(f"{root}/unwrapped").select("file_name", "line_no", "key", "value")


def _line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return spark.readStream.schema(LINE_SCHEMA).parquet(table_files(base_dir, "line_drops"))


def line_ingest_job(spark: SparkSession, base_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Publish every dropped line once as a keyless record."""
    out, ckpt = _paired(spark, out, checkpoint, "lines-topic")
    J.start_line_ingest(_line_stream(spark, base_dir), out, ckpt).awaitTermination()
    return spark.read.parquet(out).select("file_name", "line_no", "key", "value")


def keyed_line_ingest_job(spark: SparkSession, base_dir: str, sep: str = ":", strict: bool = False,
                          out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Publish every dropped line once as a keyed record split at ``sep``."""
    out, ckpt = _paired(spark, out, checkpoint, "keyed-lines-topic")
    J.start_line_ingest(_line_stream(spark, base_dir), out, ckpt,
                        keyed=True, sep=sep, strict=strict).awaitTermination()
    return spark.read.parquet(out).select("file_name", "line_no", "key", "value")
