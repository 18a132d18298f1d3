"""Consumer-group jobs: positions, lag, rewinds, incremental reads and audits."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import consumers as C
from topiclens.operators.read_delay import delay_summary, read_delays
from topiclens.session import configure, work_dir
from topiclens.sources import record_log as R
from topiclens.sources.tables import list_dirs, path_exists, small_appends, write_once, write_table
from topiclens.sources.topics import assign_offsets, placed_records, topic_ends

# A row of the commit history.
COMMIT_SCHEMA = pa.schema([
    ("group_id", pa.string()), ("topic", pa.string()), ("partition", pa.int32()), ("committed_offset", pa.int64()),
    ("commit_ts", pa.timestamp("us", "UTC")), ("member_id", pa.string()), ("metadata", pa.string())])


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return R.read_table(spark, base_dir, "offset_commits")


def _unread(spark: SparkSession, base_dir: str, topics: list[str], positions: DataFrame | None) -> DataFrame:
    """Distinct records after ``positions``; what was read before is dropped
    ahead of the shuffle that removes copies."""
    log = R.read_records(spark, base_dir).where(F.col("topic").isin(topics)).select(*R.SCAN_COLUMNS)
    return R.distinct_records(C.incremental_scan(log, positions))


def _distinct(spark: SparkSession, base_dir: str, topics: list[str] | None = None,
              columns: list[str] | None = None) -> DataFrame:
    log = R.read_records(spark, base_dir)
    if topics is not None:
        log = log.where(F.col("topic").isin(topics))
    return R.distinct_records(log.select(*(columns or R.SCAN_COLUMNS)))


def latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group's position (latest commit) in every partition it committed for."""
    return C.latest_positions(_commits(spark, base_dir))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each group is behind the end of each partition it reads."""
    pos = C.latest_positions(_commits(spark, base_dir))
    return C.consumer_lag(pos, _distinct(spark, base_dir, columns=R.RECORD_ID))


def group_read_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long records waited until each reader group had read them, per topic."""
    records = _distinct(spark, base_dir, columns=[*R.RECORD_ID, "timestamp"])
    # The delays are read several times.
    return delay_summary(write_table(spark, read_delays(_commits(spark, base_dir), records), None, "read-delays"))


def position_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return C.position_rewinds(_commits(spark, base_dir))


def commit_member_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits made by another member than the previous commit of the same
    group partition."""
    return C.commit_member_changes(_commits(spark, base_dir))


def incremental_scan(spark: SparkSession, base_dir: str, group: str = "audit-tail",
                     topics: str = "lines.raw,messages.numbered", from_beginning: bool = False) -> DataFrame:
    """Records after group's saved positions (or all, from the beginning)."""
    names = R.split_topic_list(topics)
    pos = None if from_beginning else C.group_positions(_commits(spark, base_dir), group, names)
    return _unread(spark, base_dir, names, pos).select(*R.SCAN_COLUMNS)


def positions_at_time(spark: SparkSession, base_dir: str, since: str = "2026-03-06 00:00:00") -> DataFrame:
    """Where to start reading each partition to see everything since a time (UTC)."""
    configure(spark)
    return C.positions_at_time(_distinct(spark, base_dir, columns=[*R.RECORD_ID, "timestamp"]), F.to_timestamp(F.lit(since)))


def with_saved_commits(spark: SparkSession, commits: DataFrame, saved: str) -> DataFrame:
    """The commit history together with what a job committed to ``saved``."""
    if not path_exists(spark, saved):
        return commits
    return commits.unionByName(spark.read.parquet(saved), allowMissingColumns=True)


def replay_in_batches(spark: SparkSession, base_dir: str, group: str = "replay-adhoc",
                      topics: str = "counts.changelog,messages.numbered", batch: int = 50,
                      commits_out: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """Drain the group's unread records in rounds of at most ``batch`` per
    partition, and commit after every round.

    The commits go to ``commits_out``, in the form of the commit history. A
    later call with the same folder goes on after the last committed round.
    ``max_rounds`` ends a call early.
    """
    saved = commits_out or work_dir(spark, "replay-commits")
    names = R.split_topic_list(topics)
    positions = C.group_positions(with_saved_commits(spark, _commits(spark, base_dir), saved), group, names)
    log = R.read_records(spark, base_dir).where(F.col("topic").isin(names)).select(*R.RECORD_ID)
    rounds = C.replay_rounds(R.distinct_records(C.incremental_scan(log, positions)), batch)
    if max_rounds is not None:
        rounds = rounds.where(F.col("round") <= max_rounds)
    rounds = write_table(spark, rounds, None, "replay-rounds")
    # Rounds are committed one by one and in order, so that a reader that stops
    # goes on after its last round. Only the positions come here, a few at a time.
    commit = small_appends(spark, saved)
    for done in C.round_ends(rounds).toLocalIterator():
        now = datetime.now(timezone.utc)
        commit(pa.Table.from_pylist(
            [{"group_id": group, **end.asDict(), "commit_ts": now, "metadata": ""} for end in done.ends], COMMIT_SCHEMA))
    return C.replay_summary(rounds)


def publish_audit_job(spark: SparkSession, base_dir: str, sources: str = "messages.numbered,lines.raw",
                      target: str = "text_topic", reader: str = "auditor", state: str | None = None) -> DataFrame:
    """Publish one source topic per round to ``target``, and after each round
    audit what the reader has not seen.

    ``state`` is the job's folder: ``topic`` holds the target's records,
    ``audit`` the delivery and audit lines of each round, ``commits`` the
    reader's positions; ``planned`` names the source of each round. Every step
    of a round is written whole and once. So when a call died, the next one with
    the same folder finishes its rounds; else it adds further rounds.
    """
    configure(spark)
    root = state or work_dir(spark, "publish-audit")

    def rounds(step: str) -> list[int]:
        return [int(name.partition("=")[2]) for name in list_dirs(spark, f"{root}/{step}") if name.startswith("round=")]

    def planned() -> dict[int, str]:
        # One row for each round.
        return dict(map(tuple, spark.read.parquet(f"{root}/planned").select("number", "source").collect())) if rounds("planned") else {}

    open_rounds = {n: source for n, source in planned().items() if n not in rounds("commits")}
    if not open_rounds:
        first = max(planned(), default=0) + 1
        open_rounds = dict(enumerate(sources.split(","), first))
        write_once(spark.createDataFrame(list(open_rounds.items()), "number int, source string"), f"{root}/planned/round={first}")
    for number, source in sorted(open_rounds.items()):
        if number not in rounds("topic"):
            ends = topic_ends(spark, f"{root}/topic", target)
            new = assign_offsets(R.topic_scan(R.read_records(spark, base_dir), source), target, 1)
            write_once(placed_records(new, ends), f"{root}/topic/round={number}")
        positions = None
        if rounds("commits"):
            positions = C.group_positions(spark.read.parquet(f"{root}/commits").drop("round"), reader, [target])
        unread = C.incremental_scan(spark.read.parquet(f"{root}/topic").drop("round"), positions)
        if number not in rounds("audit") and not unread.isEmpty():
            write_once(unread.select("offset", "key", "value", C.delivery_line().alias("sent"), C.audit_line().alias("line")),
                       f"{root}/audit/round={number}")
        write_once(C.commits_after(unread, reader), f"{root}/commits/round={number}")
    if not list_dirs(spark, f"{root}/audit"):
        return spark.createDataFrame([], "round int, offset long, key binary, value binary, sent string, line string")
    return spark.read.parquet(f"{root}/audit").select("round", "offset", "key", "value", "sent", "line")


def consumer_group_audit_job(spark: SparkSession, base_dir: str, group: str = "audit-tail",
                             topics: str = "lines.raw,envelopes.raw,messages.numbered",
                             state: str | None = None) -> DataFrame:
    """Audit lines for every record the group has not read, then commit.

    ``state`` is the job's folder: ``commits`` holds the positions this job
    committed (read together with the group's earlier commits), ``audit``
    one sub-folder of lines per run. A run's folder is named after the
    positions it starts from, so a run retried after a failure between
    writing its lines and committing reuses the lines already written
    instead of writing them twice. A run with nothing new writes nothing.
    """
    root = state or work_dir(spark, "audit-job")
    commits_dir = f"{root}/commits"
    commits = with_saved_commits(spark, _commits(spark, base_dir), commits_dir)
    names = R.split_topic_list(topics)
    positions = C.group_positions(commits, group, names)
    # One row per partition the group committed in: small by construction.
    start = sorted((r.topic, r.partition, r.position) for r in positions.collect())
    run = hashlib.sha256(repr((group, names, start)).encode()).hexdigest()[:16]
    run_dir = f"{root}/audit/start-{run}"
    if not path_exists(spark, f"{run_dir}/_SUCCESS"):
        unread = C.audit_lines(_unread(spark, base_dir, names, positions))
        if unread.isEmpty():
            # A folder for these positions would hide records that come later.
            return unread
        write_once(unread, run_dir)
    audit = spark.read.parquet(run_dir)
    C.commits_after(audit, group).write.mode("append").parquet(commits_dir)
    return audit
