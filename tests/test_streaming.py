from datetime import datetime, timezone

import pytest

from topiclens.plans import jobs
from topiclens.plans import words as batch_words
from topiclens.session import work_dir
from topiclens.sources.record_log import RECORD_SCHEMA


def _land(spark, folder, topic, start, values):
    rows = [(None, None if v is None else bytearray(v.encode()), topic, 0, start + i,
             datetime(2026, 3, 3, tzinfo=timezone.utc), 0, None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_streamed_counts_equal_batch(spark, base_dir):
    streamed = {r.word: r["count"] for r in jobs.resumed_count(spark, base_dir).collect()}
    batch = {r.word: r["count"] for r in batch_words.word_count(spark, base_dir).collect()}
    assert streamed == batch


def test_line_ingest_publishes_each_line_once(spark, base_dir, lines_pd):
    out = work_dir(spark, "lines")
    first = jobs.line_ingest_job(spark, base_dir, out)
    n = len(lines_pd.drop_duplicates(["file_name", "line_no"]))
    assert first.count() == n
    keyed = jobs.keyed_line_ingest_job(spark, base_dir)
    assert keyed.count() == n


def test_entity_upsert_matches_batch(spark, base_dir):
    from topiclens.plans import envelopes

    streamed = sorted(tuple(r) for r in jobs.entity_state_upsert_job(spark, base_dir).collect())
    batch = sorted(tuple(r) for r in envelopes.entity_current_state(spark, base_dir).collect())
    assert streamed == batch


def test_state_table_skips_a_half_written_version(spark):
    from topiclens.sources.tables import VersionedTable

    t = VersionedTable(spark, None, "state-test", key="k", order=["o"])
    t.merge_latest(spark.createDataFrame([("a", 1, "x")], "k string, o int, v string"), "k", ["o"])
    # a folder without a commit marker, as left by a write that died
    spark.createDataFrame([("a", 9, "bad")], "k string, o int, v string").write.parquet(f"{t.path}/delta=000002")
    import os
    os.remove(f"{t.path}/delta=000002/_SUCCESS")
    t.merge_latest(spark.createDataFrame([("a", 2, "y")], "k string, o int, v string"), "k", ["o"])
    assert [tuple(r) for r in t.read().collect()] == [("a", 2, "y")]


def test_state_table_removes_only_its_own_superseded_versions(spark):
    from topiclens.sources.tables import VersionedTable, list_dirs

    t = VersionedTable(spark, None, "state-gc", key="k", order=["o"], compact_every=2)
    schema = "k string, o int, v string"
    for i in range(12):
        t.merge_latest(spark.createDataFrame([(f"k{i % 3}", i, f"v{i}")], schema), "k", ["o"])
    dirs = sorted(list_dirs(spark, t.path))
    assert len([d for d in dirs if d.startswith("base=")]) == 2
    assert sorted(tuple(r) for r in t.read().collect()) == [("k0", 9, "v9"), ("k1", 10, "v10"), ("k2", 11, "v11")]
    # a second writer's versions are left alone
    other = VersionedTable(spark, t.path, key="k", order=["o"], compact_every=2)
    for i in range(12, 18):
        other.merge_latest(spark.createDataFrame([("k0", i, f"v{i}")], schema), "k", ["o"])
    after = set(list_dirs(spark, t.path))
    assert set(dirs) <= after
    assert sorted(tuple(r) for r in other.read().collect())[0] == ("k0", 17, "v17")


def _state_threads(spark):
    return sum("CheckpointFileManager" in t.getName() for t in spark._jvm.java.lang.Thread.getAllStackTraces().keySet())


def test_ended_job_keeps_no_state_open(spark, tmp_path):
    _land(spark, f"{tmp_path}/topic_log.parquet", "t", 0, ["a b", '{"header": null, "Body": ["a"]}'])
    before, settings = _state_threads(spark), spark.conf.getAll
    assert {r.job for r in jobs.fan_out_job(spark, str(tmp_path), "t").collect()} == {"word_count", "envelope"}
    assert _state_threads(spark) <= before
    assert spark.conf.getAll == settings
