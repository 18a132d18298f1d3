from pyspark.sql import functions as F

from topiclens.plans import consumers as P


def _latest(commits_pd):
    c = commits_pd.drop_duplicates().sort_values(["commit_ts", "committed_offset"])
    last = c.groupby(["group_id", "topic", "partition"]).tail(1)
    return {(r.group_id, r.topic, r.partition): r.committed_offset for r in last.itertuples()}, c


def test_latest_positions(spark, base_dir, commits_pd):
    want, c = _latest(commits_pd)
    got = P.latest_positions(spark, base_dir).collect()
    assert {(r.group_id, r.topic, r.partition): r.position for r in got} == want
    sizes = c.groupby(["group_id", "topic", "partition"]).size().to_dict()
    assert {(r.group_id, r.topic, r.partition): r.commits for r in got} == sizes


def test_consumer_lag(spark, base_dir, commits_pd, log_pd):
    want, _ = _latest(commits_pd)
    for r in P.consumer_lag(spark, base_dir).collect():
        g = log_pd[(log_pd.topic == r.topic) & (log_pd.partition == r.partition)]
        pos = want[(r.group_id, r.topic, r.partition)]
        end = None if g.empty else int(g.offset.max()) + 1
        assert r.end_offset == end
        assert r.lag == (None if end is None else end - pos)
        assert r.pending == int((g.offset >= pos).sum())


def test_position_rewinds(spark, base_dir, commits_pd):
    c = commits_pd.drop_duplicates().sort_values(["commit_ts", "committed_offset"])
    want = set()
    for k, g in c.groupby(["group_id", "topic", "partition"]):
        offs = list(g.committed_offset)
        for a, b in zip(offs, offs[1:]):
            if b < a:
                want.add((*k, b, a))
    got = {(r.group_id, r.topic, r.partition, r.committed_offset, r.previous_offset)
           for r in P.position_rewinds(spark, base_dir).collect()}
    assert got == want


def test_incremental_scan_and_replay(spark, base_dir, commits_pd, log_pd):
    want_pos, _ = _latest(commits_pd)
    topics = ["lines.raw", "messages.numbered"]
    sel = log_pd[log_pd.topic.isin(topics)]
    keep = [r for r in sel.itertuples()
            if r.offset >= want_pos.get(("audit-tail", r.topic, r.partition), -1)]
    got = P.incremental_scan(spark, base_dir, "audit-tail", ",".join(topics))
    assert got.count() == len(keep)
    assert P.incremental_scan(spark, base_dir, "audit-tail", ",".join(topics), True).count() == len(sel)
    assert P.incremental_scan(spark, base_dir, "audit-tail", " lines.raw").count() == 0
    summary = P.replay_in_batches(spark, base_dir, "audit-tail", ",".join(topics), batch=7).collect()
    per = {}
    for r in keep:
        per.setdefault((r.topic, r.partition), []).append(r.offset)
    assert {(r.topic, r.partition): (r.rounds, r.records, r.final_position) for r in summary} == \
        {k: (-(-len(v) // 7), len(v), max(v) + 1) for k, v in per.items()}


def test_audit_job_commits_and_second_run_writes_nothing(spark, base_dir):
    from topiclens.session import work_dir

    state = work_dir(spark, "audit-test")
    first = P.consumer_group_audit_job(spark, base_dir, "audit-tail", "lines.raw", state)
    assert first.count() > 0
    assert first.where(~F.col("line").startswith("Topic: lines.raw,Key: ")).count() == 0
    second = P.consumer_group_audit_job(spark, base_dir, "audit-tail", "lines.raw", state)
    assert second.count() == 0
