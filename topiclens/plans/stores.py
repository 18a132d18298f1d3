"""Jobs that keep a store of topics: cleaning up, moving to another store, indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import consumers as C
from topiclens.operators.ordered import OFFSET_BLOCK, dense_position
from topiclens.operators.retention import retained_records
from topiclens.operators.text_index import in_buckets, index_rows, read_index
from topiclens.session import configure, work_dir
from topiclens.sources.record_log import RECORD_ID, RECORD_SCHEMA, distinct_records, read_records, read_table
from topiclens.sources.tables import complete_runs, path_exists, write_once
from topiclens.sources.topics import append_records, assign_offsets

PARTITION = ["topic", "partition"]
RECORD_COLUMNS = RECORD_SCHEMA.names


def stored_topics(spark: SparkSession, store: str) -> DataFrame:
    """The records in a store that :func:`topic_retention_job` keeps."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{store}/records/run={complete_runs(spark, f'{store}/records')[-1]}")


def _next_offsets(records: DataFrame) -> DataFrame:
    """``topic, partition, next``: the offset after the last record."""
    return records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next"))


def topic_retention_job(spark: SparkSession, base_dir: str, now: str = "2026-03-12 00:00:00", default_days: float = 7,
                        store: str | None = None) -> DataFrame:
    """Apply each topic's cleanup policy to the stored topics and return what stays.

    The first call with a ``store`` fills it from the record log, later ones
    clean up what it holds. Each run writes ``records/run=N``, which replaces the
    run before as soon as it is complete. Before that it notes in ``ends`` how far
    every partition had come, so that :func:`append_to_store` never gives an
    offset twice. Folders of earlier runs stay until the store's owner removes
    them. Clean up and append one after the other, not at the same time.
    """
    configure(spark)
    store = store or work_dir(spark, "topics")
    done = complete_runs(spark, f"{store}/records")
    records = stored_topics(spark, store) if done else read_records(spark, base_dir).select(*RECORD_COLUMNS)
    _next_offsets(records).write.mode("append").parquet(f"{store}/ends")
    kept = retained_records(records, read_table(spark, base_dir, "topic_catalog"), now, int(default_days * 86_400_000))
    write_once(distinct_records(kept), f"{store}/records/run={max(done, default=0) + 1}")
    return stored_topics(spark, store).select(*RECORD_ID, "key", "value", "timestamp")


def append_to_store(spark: SparkSession, records: DataFrame, topic: str, partitions: int, store: str) -> None:
    """Append records (``key, value, partition, offset``) to a topic of the
    store, behind every offset that its partitions ever had."""
    ends = _next_offsets(stored_topics(spark, store)).unionByName(spark.read.parquet(f"{store}/ends"))
    ends = ends.where(F.col("topic") == topic).groupBy("partition").agg(F.max("next").alias("_end"))
    # One row per partition, fixed before the topic grows.
    ends = spark.createDataFrame(ends.collect(), "partition int, _end long")
    append_records(assign_offsets(records, topic, partitions), ends, f"{store}/records/run={complete_runs(spark, f'{store}/records')[-1]}")


def _checksums() -> list:
    """Number of records, and a sum of hashes that tells a lost, changed, moved or added one."""
    return [F.count("*").alias("records"), F.sum(F.xxhash64(*RECORD_COLUMNS).cast("decimal(38,0)")).alias("hashes")]


def topic_migration_job(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Move all topics to a new store without gaps between offsets, and carry
    over where each reader group stopped.

    ``state`` is the job's folder: ``records`` is the new store, ``positions``
    the groups' new positions (returned), ``set-aside`` positions for topics or
    partitions that the catalog does not know. The store is read back before any
    position is saved; a difference fails the job. Each step is written whole and
    once, so a call after a crash goes on with what is missing, and a call after
    the end changes nothing.
    """
    configure(spark)
    root = state or work_dir(spark, "migration")
    if path_exists(spark, f"{root}/positions/_SUCCESS"):
        return spark.read.parquet(f"{root}/positions")
    log = distinct_records(read_records(spark, base_dir).select(*RECORD_COLUMNS))
    moved = dense_position(log.withColumnRenamed("offset", "_old"), PARTITION, ["_old"], F.floor(F.col("_old") / OFFSET_BLOCK), "offset")
    moved = moved.select(*RECORD_COLUMNS)
    if path_exists(spark, f"{root}/records/_SUCCESS"):
        expected = moved.agg(*_checksums()).first().asDict()
    else:
        sent = Observation()
        write_once(moved.observe(sent, *_checksums()), f"{root}/records")
        expected = sent.get
    found = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records").agg(*_checksums()).first().asDict()
    if found != expected:
        raise OSError(f"{root}/records does not hold the records moved: {found} instead of {expected}")

    known = read_table(spark, base_dir, "topic_catalog").groupBy("topic").agg(F.max("partitions").alias("_partitions"))
    positions = C.latest_positions(read_table(spark, base_dir, "offset_commits")).join(known, "topic", "left")
    valid = F.coalesce((F.col("partition") >= 0) & (F.col("partition") < F.col("_partitions")), F.lit(False))
    write_once(positions.where(~valid).drop("_partitions"), f"{root}/set-aside")
    ids = distinct_records(read_records(spark, base_dir).select(*RECORD_ID))
    unread = C.consumer_lag(positions.where(valid), ids).select(*C.GROUP_PARTITION, "position", F.col("pending").alias("unread"))
    sizes = ids.groupBy(*PARTITION).agg(F.count("*").alias("_size"))
    write_once(unread.join(sizes, PARTITION, "left").select(
        *C.GROUP_PARTITION, "position", (F.coalesce("_size", F.lit(0)) - F.col("unread")).alias("new_position"), "unread"), f"{root}/positions")
    return spark.read.parquet(f"{root}/positions")


def text_index_job(spark: SparkSession, base_dir: str, topic: str = "lines.raw", out: str | None = None) -> DataFrame:
    """Index the words of a text topic, to find records without reading it.

    ``out`` is the job's folder: ``records/run=N`` names the records that a run
    takes up, ``index/run=N`` holds their words. A later call with the same
    ``out`` adds only records that no run has taken up, after finishing a run
    that died. Search with
    :func:`topiclens.operators.text_index.records_with_phrase`.
    """
    configure(spark)
    root = out or work_dir(spark, "text-index")
    log = read_records(spark, base_dir).where(F.col("topic") == topic)
    taken = complete_runs(spark, f"{root}/records")
    new = distinct_records(log.select(*RECORD_ID))
    if taken:
        new = new.join(spark.read.parquet(*[f"{root}/records/run={n}" for n in taken]), RECORD_ID, "left_anti")
    if not taken or not new.isEmpty():
        write_once(new, f"{root}/records/run={max(taken, default=0) + 1}")
    for run in sorted(set(complete_runs(spark, f"{root}/records")) - set(complete_runs(spark, f"{root}/index"))):
        of_run = spark.read.parquet(f"{root}/records/run={run}")
        records = distinct_records(log.select(*RECORD_ID, "value").join(of_run, RECORD_ID, "left_semi"))
        write_once(in_buckets(index_rows(records)), f"{root}/index/run={run}", partition_by=["bucket"])
    return read_index(spark, f"{root}/index").select("word", *RECORD_ID, "positions")
