"""Delays until records are read, against every commit tried in turn."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd

from topiclens.operators.read_delay import delay_summary, read_delays
from topiclens.plans import consumers, jobs, words

START = datetime(2026, 3, 2)


def by_hand(commits, records):
    """commits: (group, topic, partition) -> [(offset, seconds)]; records: (topic, partition) -> [(offset, seconds)]."""
    delays = defaultdict(list)
    for (group, topic, partition), done in commits.items():
        for offset, t in records.get((topic, partition), []):
            at = min((c for upto, c in done if c >= t and upto > offset), default=None)
            delays[group, topic].append(None if at is None else at - t)
    want = {}
    for key, found in delays.items():
        read = sorted(d for d in found if d is not None)
        place = lambda q: read[-(-len(read) * q // 100) - 1] if read else None
        want[key] = (len(found), len(found) - len(read), place(50), place(99), read[-1] if read else None)
    return want


def test_delays_with_rewinds_and_records_from_the_future(spark):
    rng = random.Random(3)
    commits = {(g, t, p): [(rng.randint(0, 60), rng.randint(0, 40_000)) for _ in range(rng.randint(1, 12))] for g in "ab" for t in ("t", "u") for p in (0, 1)}
    commits["c", "t", 0], commits["d", "none", 0] = [(0, 5)], [(9, 5)]
    records = {(t, p): [(o, rng.randint(0, 40_000)) for o in rng.sample(range(60), 50)] for t in ("t", "u") for p in (0, 1)}
    at = lambda s: START + timedelta(seconds=s)
    c = spark.createDataFrame([(*k, o, at(s)) for k, done in commits.items() for o, s in done * 2],
                              "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp")
    r = spark.createDataFrame([(*k, o, at(s)) for k, rows in records.items() for o, s in rows], "topic string, partition int, offset long, timestamp timestamp")
    micros = lambda v: v[:2] + tuple(None if x is None else x * 1_000_000 for x in v[2:])
    got = {(x.group_id, x.topic): tuple(x)[2:] for x in delay_summary(read_delays(c, r)).collect()}
    assert got == {k: micros(v) for k, v in by_hand(commits, records).items()}


def test_delays_of_the_log(spark, base_dir, log_pd, commits_pd):
    us = lambda t: (t.dt.tz_localize(None) - pd.Timestamp(0)) // pd.Timedelta(microseconds=1)
    commits = {k: list(zip(p.committed_offset, us(p.commit_ts))) for k, p in commits_pd.drop_duplicates().groupby(["group_id", "topic", "partition"])}
    records = {k: list(zip(p.offset, us(p.timestamp))) for k, p in log_pd.groupby(["topic", "partition"])}
    got = {(r.group_id, r.topic): tuple(r)[2:] for r in consumers.group_read_delay(spark, base_dir).collect()}
    assert got == by_hand(commits, records)


def test_daily_updates_end_with_the_word_counts(spark, base_dir, log_pd):
    updates = jobs.changelog_stream_updates(spark, base_dir).collect()
    last, per_word = {}, Counter((r.batch, r.word) for r in updates)
    for r in sorted(updates, key=lambda r: r.batch):
        assert r["count"] > last.get(r.word, 0)
        last[r.word] = r["count"]
    assert last == dict(words.word_count(spark, base_dir).collect()) and max(per_word.values()) == 1
    assert len({b for b, _ in per_word}) == log_pd[log_pd.topic == "lines.raw"].timestamp.dt.date.nunique()
