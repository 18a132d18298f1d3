"""Stores of topics that are cleaned up, moved and indexed; sessions and daily counts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from topiclens.operators.sessions import device_sessions
from topiclens.operators.text_index import records_with_phrase
from topiclens.plans import consumers, envelopes, records, stores, words
from topiclens.sources.record_log import RECORD_SCHEMA
from topiclens.sources.tables import complete_runs

NOW = "2026-03-12 00:00:00"


def _ids(df):
    return Counter((r.topic, r.partition, r.offset) for r in df.select("topic", "partition", "offset").collect())


def _log_of(spark, base, rows, catalog=()):
    """A folder of tables made up for a test; rows are (topic, partition, offset, key, value, days before NOW)."""
    at = lambda days: datetime.fromisoformat(NOW) - timedelta(days=days)
    made = [(k and k.encode(), v and v.encode(), t, p, o, at(days), 0, [("h", b"1")]) for t, p, o, k, v, days in rows]
    spark.createDataFrame(made, RECORD_SCHEMA).write.mode("append").parquet(f"{base}/topic_log.parquet")
    if catalog:
        spark.createDataFrame(list(catalog), "topic string, partitions int, cleanup_policy string, retention_ms long").write.parquet(
            f"{base}/topic_catalog.parquet")


def test_retention_of_small_topics(spark, tmp_path):
    base, store = str(tmp_path / "tables"), str(tmp_path / "store")
    day = 86_400_000
    _log_of(spark, base, [
        ("aged", 0, 3, "a", "x", 9), ("aged", 0, 4, "a", "x", 1), ("aged", 0, 7, "a", "x", 9), ("aged", 0, 7, "a", "x", 9),
        ("aged", 1, 5, None, "x", 8), ("kept", 0, 0, "a", "x", 99), ("short", 0, 1, "a", "x", 3),
        ("last", 0, 0, "a", "1", 99), ("last", 0, 1, "a", "2", 50), ("last", 0, 2, "b", "1", 1), ("last", 0, 3, "b", None, 1),
        ("last", 0, 4, None, "1", 1), ("last", 1, 0, "a", "1", 1), ("unknown", 0, 0, "a", "x", 99)],
        [("aged", 2, "delete", None), ("kept", 1, "delete", -1), ("short", 1, "delete", 2 * day), ("last", 2, "compact", None),
         ("long", 1, "delete", 2**63 - 1)])
    want = Counter([("aged", 0, 4), ("aged", 0, 7), ("kept", 0, 0), ("last", 0, 1), ("last", 1, 0), ("unknown", 0, 0)])
    assert _ids(stores.topic_retention_job(spark, base, NOW, store=store)) == want
    assert _ids(stores.topic_retention_job(spark, base, NOW, store=store)) == want
    # Partitions that were emptied go on where they stopped.
    new = spark.createDataFrame([(None, b"new", 0, i) for i in range(20)], "key binary, value binary, partition int, offset long")
    stores.append_to_store(spark, new, "aged", 2, store)
    first = stores.stored_topics(spark, store).where("value = cast('new' as binary)").groupBy("partition").agg(F.min("offset")).collect()
    assert dict(map(tuple, first)) == {0: 8, 1: 6}
    stores.topic_retention_job(spark, base, "2100-01-01 00:00:00", store=store)
    stores.append_to_store(spark, new, "aged", 2, store)
    again = stores.stored_topics(spark, store).where("topic = 'aged'").agg(F.min("offset"), F.count("*")).first()
    assert again[0] > 8 and again[1] == 20


def test_retention_of_the_log(spark, base_dir, log_pd):
    catalog = {r.topic: r for r in spark.read.parquet(f"{base_dir}/topic_catalog.parquet").collect()}
    want = Counter()
    for (topic, partition), part in log_pd.sort_values("offset").groupby(["topic", "partition"]):
        rule = catalog.get(topic)
        if rule and rule.cleanup_policy == "compact":
            part = part[part.key.notna()].drop_duplicates("key", keep="last")
            part = part[part.value.notna()]
        elif rule and rule.cleanup_policy == "delete":
            keep = timedelta(days=7) if rule.retention_ms is None else timedelta(milliseconds=rule.retention_ms)
            old = part.timestamp.dt.tz_localize(None) < datetime.fromisoformat(NOW) - keep
            part = part[~old.cummin()]
        want.update((topic, partition, o) for o in part.offset)
    assert _ids(stores.topic_retention_job(spark, base_dir)) == want


def test_groups_read_on_after_migration(spark, base_dir, log_pd, tmp_path):
    state = str(tmp_path / "state")
    got = {(r.group_id, r.topic, r.partition): r for r in stores.topic_migration_job(spark, base_dir, state).collect()}
    catalog = dict(spark.read.parquet(f"{base_dir}/topic_catalog.parquet").select("topic", "partitions").collect())
    held = {k: sorted(p.offset) for k, p in log_pd.groupby(["topic", "partition"])}
    positions = consumers.latest_positions(spark, base_dir).collect()
    valid = [r for r in positions if 0 <= r.partition < catalog.get(r.topic, 0)]
    assert len(got) == len(valid) and spark.read.parquet(f"{state}/set-aside").count() == len(positions) - len(valid)
    for r in valid:
        offsets = held.get((r.topic, r.partition), [])
        new = got[r.group_id, r.topic, r.partition]
        before = sum(o < r.position for o in offsets)
        assert (new.position, new.new_position, new.unread) == (r.position, before, len(offsets) - before)

    store = spark.read.parquet(f"{state}/records").toPandas()
    old = log_pd.sort_values(["topic", "partition", "offset"]).reset_index(drop=True)
    new = store.sort_values(["topic", "partition", "offset"]).reset_index(drop=True)
    assert (new.offset == new.groupby(["topic", "partition"]).cumcount()).all()
    for c in ("topic", "partition", "timestamp_type", "key", "value"):
        pd.testing.assert_series_equal(new[c].map(lambda v: None if v is None else bytes(v) if isinstance(v, bytearray) else v), old[c], check_dtype=False)
    stores.topic_migration_job(spark, base_dir, state)
    assert spark.read.parquet(f"{state}/records").count() == len(old)


def test_a_damaged_store_fails_the_migration(spark, tmp_path):
    base, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _log_of(spark, base, [("t", 0, 5, "a", "x", 1), ("t", 0, 9, "b", None, 1)], [("t", 1, "delete", None)])
    when = datetime(2026, 3, 3)
    spark.createDataFrame([("g", "t", 0, 6, when, "m", ""), ("g", " t", 0, 6, when, "m", ""), ("g", "t", 1, 6, when, "m", "")],
                          "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, member_id string, metadata string"
                          ).write.parquet(f"{base}/offset_commits.parquet")
    # Stands for a store that lost a record before its positions were saved.
    spark.read.parquet(f"{base}/topic_log.parquet").where("offset = 5").write.parquet(f"{state}/records")
    with pytest.raises(OSError):
        stores.topic_migration_job(spark, base, state)
    whole = str(tmp_path / "whole")
    assert [tuple(r) for r in stores.topic_migration_job(spark, base, whole).collect()] == [("g", "t", 0, 6, 1, 1)]
    aside = spark.read.parquet(f"{whole}/set-aside").select("topic", "partition").collect()
    assert sorted(map(tuple, aside)) == [(" t", 0), ("t", 1)]


def test_index_holds_every_token_once(spark, base_dir):
    want = defaultdict(list)
    for r in words.tokenize(spark, base_dir).orderBy("pos").collect():
        want[r.token, r.topic, r.partition, r.offset].append(r.pos)
    got = stores.text_index_job(spark, base_dir).collect()
    assert {tuple(r[:4]): r.positions for r in got} == want and len(got) == len(want)


def test_index_grows_and_finds_phrases(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "index")
    _log_of(spark, base, [("lines.raw", 0, 1, None, "The red, red car", 1), ("lines.raw", 0, 2, None, "car red", 1), ("lines.raw", 0, 3, None, None, 1)])
    first = stores.text_index_job(spark, base, out=out).count()
    assert stores.text_index_job(spark, base, out=out).count() == first == 5
    _log_of(spark, base, [("lines.raw", 1, 1, None, "a RED\ncar; red car", 1)])
    assert stores.text_index_job(spark, base, out=out).count() == first + 3
    found = lambda phrase: sorted(tuple(r)[1:] for r in records_with_phrase(spark, f"{out}/index", phrase).collect())
    assert found("red car") == [(0, 1), (1, 1)] and found("Red red car") == [(0, 1)]
    assert found(" car") == [(0, 1), (0, 2), (1, 1)] and found("...") == found("blue car") == []
    plan = records_with_phrase(spark, f"{out}/index", "red")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan


def test_a_died_index_run_is_finished(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "index")
    _log_of(spark, base, [("lines.raw", 0, 1, None, "one two", 1), ("lines.raw", 0, 2, None, "two", 1)])
    # Stands for a run that took up a record and died before it was indexed.
    spark.createDataFrame([("lines.raw", 0, 2)], "topic string, partition int, offset long").write.parquet(f"{out}/records/run=1")
    for _ in range(2):
        got = sorted((r.word, r.offset) for r in stores.text_index_job(spark, base, out=out).collect())
        assert got == [("one", 1), ("two", 1), ("two", 2)]
    assert complete_runs(spark, f"{out}/records") == complete_runs(spark, f"{out}/index") == [1, 2]


def test_stores_of_empty_topics(spark, tmp_path):
    base = str(tmp_path / "tables")
    _log_of(spark, base, [], [("t", 1, "delete", None)])
    assert stores.text_index_job(spark, base).count() == stores.topic_retention_job(spark, base).count() == 0
    assert records.device_sessions(spark, base).count() == 0


def test_sessions(spark, base_dir, log_pd):
    limit = pd.Timedelta(minutes=30)
    rows = log_pd[log_pd.topic.isin(["lines.raw", "envelopes.raw"]) & log_pd.key.notna()]
    want = set()
    for key, part in rows.groupby("key"):
        t = part.timestamp.sort_values()
        sessions = [s for _, s in t.groupby((t.diff() > limit).cumsum())]
        for s, after in zip(sessions, [*sessions[1:], None]):
            silence = None if after is None else (after.min() - s.max()) // pd.Timedelta(microseconds=1)
            want.add((bytes(key), s.min().timestamp(), s.max().timestamp(), len(s), silence))
    utc = lambda t: t.astimezone().timestamp()
    got = [(bytes(r.key), utc(r.session_start), utc(r.session_end), r.records, r.silence_us) for r in records.device_sessions(spark, base_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def test_a_session_lasts_up_to_the_limit_exactly(spark):
    rows = spark.createDataFrame([(b"k", s) for s in (0, 10, 20, 31)], "key binary, s int").select("key", F.timestamp_seconds("s").alias("timestamp"))
    assert sorted(tuple(r[3:]) for r in device_sessions(rows, 10_000_000).collect()) == [(1, None), (3, 11_000_000)]
    assert device_sessions(rows, 0).count() == 4 and device_sessions(rows.limit(0), 10).count() == 0


def test_statuses_at_the_end_of_each_day(spark, base_dir):
    periods, day = envelopes.entity_status_history(spark, base_dir).collect(), 86_400_000
    for first, last in (("2026-03-02", "2026-03-08"), ("2026-03-05", "2026-03-20")):
        want, d = Counter(), datetime.fromisoformat(first)
        while d <= datetime.fromisoformat(last):
            end = (d - datetime(1970, 1, 1)).days * day + day
            want.update((d.date(), p.status) for p in periods if p.valid_from < end and (p.valid_to is None or p.valid_to >= end))
            d += timedelta(days=1)
        got = envelopes.entity_status_daily(spark, base_dir, first, last).collect()
        assert {(r.day, r.status): r.entities for r in got} == want and len(got) == len(want) > 0
