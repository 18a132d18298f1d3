import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from brute import decode, envelope_status
from topiclens.plans import envelopes, jobs, records, words


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} table folder")
    return path


@pytest.fixture(scope="module")
def log_pd(base_dir):
    t = pq.read_table(os.path.join(base_dir, "topic_log.parquet")).to_pandas()
    return t.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


def test_audit_lines_whole_table(spark, base_dir, log_pd):
    topics = ["lines.raw", "envelopes.raw", "messages.numbered"]
    sel = log_pd[log_pd.topic.isin(topics)]
    show = lambda b: "null" if b is None else decode(b)
    want = {(r.topic, r.partition, r.offset):
            f"Topic: {r.topic},Key: {show(r.key)},Value: {show(r.value)}, Offset: {r.offset}, Partition: {r.partition}"
            for r in sel.itertuples()}
    got = {(r.topic, r.partition, r.offset): r.line for r in records.audit_lines(spark, base_dir).collect()}
    assert got == want


def test_changelog_value_check_whole_table(spark, base_dir, log_pd):
    cl = log_pd[(log_pd.topic == "counts.changelog") & log_pd.value.notna()]
    want = {(r.partition, r.offset, decode(r.key), len(r.value), bytes(r.value).hex().upper())
            for r in cl.itertuples() if len(r.value) != 8}
    got = {tuple(r) for r in words.changelog_value_check(spark, base_dir).collect()}
    assert got == want


def test_status_summary_whole_table(spark, base_dir, log_pd):
    env = log_pd[log_pd.topic == "envelopes.raw"]
    want = collections.defaultdict(lambda: [0, 0])
    for r in env.itertuples():
        s = envelope_status(r.value)
        want[s][0] += 1
        if s == "ok":
            want[s][1] += len(json.loads(decode(r.value))["Body"])
    got = {r.status: [r.records, r.entries] for r in envelopes.envelope_status_summary(spark, base_dir).collect()}
    assert got == dict(want)


def test_unwrap_job_equals_batch_lines(spark, base_dir):
    streamed = {(r.partition, r.offset): (r.key, r.value) for r in jobs.envelope_unwrap_job(spark, base_dir).collect()}
    batch = {(r.partition, r.offset): (r.key, r.lines) for r in envelopes.envelope_body_lines(spark, base_dir).collect()}
    assert streamed == batch


def test_fan_out_parts_equal_single_jobs(spark, base_dir):
    fan = jobs.fan_out_job(spark, base_dir).toPandas()
    wc = fan[fan.job == "word_count"]
    alone = {r.word: r["count"] for r in words.word_count(spark, base_dir, topic="envelopes.raw").collect()}
    assert dict(zip(wc.word, wc["count"])) == alone
    env = fan[fan.job == "envelope"]
    lines = {(r.partition, r.offset): r.lines for r in envelopes.envelope_body_lines(spark, base_dir).collect()}
    assert dict(zip(zip(env.partition, env.offset), env.value)) == lines


def test_envelope_source_summary(spark, base_dir, log_pd):
    import datetime as dt
    import re

    env = log_pd[log_pd.topic == "envelopes.raw"]
    want = {}
    for r in env.itertuples():
        if envelope_status(r.value) != "ok":
            continue
        doc = json.loads(decode(r.value))
        h = doc["header"] or {}
        k = (h.get("source_system"), h.get("target_system"), h.get("table_name"))
        k = tuple(None if v is None else (v if isinstance(v, str) else json.dumps(v)) for v in k)
        t = h.get("tx_times")
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(\d{2}):(\d{2}):(\d{2})", t) if isinstance(t, str) else None
        ts = dt.datetime(*map(int, m.groups())) if m else None
        e = want.setdefault(k, [0, 0, None, None])
        e[0] += 1
        e[1] += len(doc["Body"])
        if ts is not None:
            e[2] = ts if e[2] is None else min(e[2], ts)
            e[3] = ts if e[3] is None else max(e[3], ts)
    got = {(r.source_system, r.target_system, r.table_name): [r.envelopes, r.entries, r.first_tx_time, r.last_tx_time]
           for r in envelopes.envelope_source_summary(spark, base_dir).collect()}
    assert got == want


def _ok_entries(log_pd):
    env = log_pd[log_pd.topic == "envelopes.raw"]
    for r in env.itertuples():
        if envelope_status(r.value) != "ok":
            continue
        doc = json.loads(decode(r.value))
        for pos, e in enumerate(doc["Body"]):
            if isinstance(e, dict):
                yield r, doc.get("header") or {}, pos, e


def test_typed_fields_whole_table(spark, base_dir, log_pd):
    def get(e, *path):
        for k in path:
            e = e.get(k) if isinstance(e, dict) else None
        return e

    def as_int(x, bits):
        ok = isinstance(x, int) and not isinstance(x, bool) and -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)
        return x if ok else None

    want = {}
    for r, _, pos, e in _ok_entries(log_pd):
        want[(r.partition, r.offset, pos)] = (
            as_int(get(e, "entry_id"), 64), get(e, "entity_key"), get(e, "entity_id"), get(e, "field_values", "Status"),
            get(e, "field_values", "Completed"), as_int(get(e, "field_values", "MaxNumAutoRetries"), 32),
            as_int(get(e, "field_values", "StatusUpdated"), 64), get(e, "location"), get(e, "tags"))
    got = {(r.partition, r.offset, r.pos): (r.entry_id, r.entity_key, r.entity_id, r.status, r.completed, r.max_retries,
                                           r.status_updated, r.location, r.tags)
           for r in envelopes.envelope_typed_fields(spark, base_dir).collect()}
    assert got == want


def test_time_fields_whole_table(spark, base_dir, log_pd):
    import datetime as dt
    import re

    def ntz(text, pattern, millis):
        m = re.fullmatch(pattern, text) if isinstance(text, str) else None
        if not m:
            return None
        g = list(map(int, m.groups()))
        try:
            return dt.datetime(*g[:6], g[6] * 1000 if millis else 0)
        except ValueError:
            return None

    want = {}
    for r, h, pos, e in _ok_entries(log_pd):
        tid = h.get("transaction_id")
        t = e.get("time")
        inst = None
        if isinstance(t, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})", t):
            inst = dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
        ms = (e.get("field_values") or {}).get("StatusUpdated")
        upd = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) if isinstance(ms, int) else None
        want[(r.partition, r.offset, pos)] = (
            ntz(h.get("tx_times"), r"(\d{4})-(\d{2})-(\d{2})(\d{2}):(\d{2}):(\d{2})", False),
            ntz(tid[:17] if isinstance(tid, str) and len(tid) >= 17 else None,
                r"(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})", True),
            inst, upd)
    utc = lambda x: None if x is None else x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    got = {(r.partition, r.offset, r.pos): (r.tx_time, r.tx_id_time, utc(r.entry_time), utc(r.updated))
           for r in envelopes.envelope_time_fields(spark, base_dir).collect()}
    assert got == want


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "number"


def test_body_row_kinds_whole_table(spark, base_dir, log_pd):
    want = {}
    env = log_pd[log_pd.topic == "envelopes.raw"]
    for r in env.itertuples():
        if envelope_status(r.value) == "ok":
            for pos, e in enumerate(json.loads(decode(r.value))["Body"]):
                want[(r.partition, r.offset, pos)] = _kind(e)
    got = {(r.partition, r.offset, r.pos): r.kind for r in envelopes.envelope_body_rows(spark, base_dir).collect()}
    assert got == want


def test_field_paths_whole_table(spark, base_dir, log_pd):
    def walk(v, path, out):
        if isinstance(v, dict):
            if not v:
                out.add((path, "object"))
            for k, x in v.items():
                walk(x, k if path == "" else path + "." + k, out)
        elif isinstance(v, list):
            if not v:
                out.add((path, "array"))
            for x in v:
                walk(x, path + "[*]", out)
        else:
            t = {type(None): "null", bool: "boolean", int: "integer", float: "decimal", str: "string"}[type(v)]
            out.add((path, t))

    want = collections.Counter()
    for _, _, _, e in _ok_entries(log_pd):
        seen = set()
        walk(e, "", seen)
        want.update(seen)
    got = {(r.path, r.type): r.entries for r in envelopes.envelope_field_paths(spark, base_dir).collect()}
    assert got == dict(want)


def test_header_batch_size_and_dedupe_whole_table(spark, base_dir, log_pd):
    import re

    env = log_pd[log_pd.topic == "envelopes.raw"]
    hdr, bad = {}, {}
    first = {}
    for r in env.itertuples():
        if envelope_status(r.value) != "ok":
            continue
        doc = json.loads(decode(r.value))
        h = doc["header"]
        text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
        hdr[(r.partition, r.offset)] = None if h is None else {k: text(v) for k, v in h.items()}
        bs = None if h is None else text(h.get("batch_size"))
        n = len(doc["Body"])
        if bs is None or not re.fullmatch(r"[+-]?[0-9]+", bs) or int(bs) != n:
            bad[(r.partition, r.offset)] = (bs, n)
        for pos, e in enumerate(doc["Body"]):
            eid = e.get("entry_id") if isinstance(e, dict) else None
            if isinstance(eid, int) and not isinstance(eid, bool) and -2**63 <= eid < 2**63:
                k = (r.timestamp, r.partition, r.offset, pos)
                f, c = first.get(eid, (None, 0))
                first[eid] = (k if f is None or k < f else f, c + 1)
    got_h = {(r.partition, r.offset): r.header for r in envelopes.envelope_header(spark, base_dir).collect()}
    assert got_h == hdr
    got_b = {(r.partition, r.offset): (r.batch_size, r.entries) for r in envelopes.envelope_batch_size_check(spark, base_dir).collect()}
    assert got_b == bad
    got_d = {r.entry_id: (r.first_partition, r.first_offset, r.first_pos, r.copies)
             for r in envelopes.envelope_entry_dedupe(spark, base_dir).collect()}
    assert got_d == {eid: (k[1], k[2], k[3], c) for eid, (k, c) in first.items()}


def test_entity_state_whole_table(spark, base_dir, log_pd):
    best = {}
    for r, _, pos, e in _ok_entries(log_pd):
        key = e.get("entity_key")
        if not isinstance(key, str):
            continue
        fv = e.get("field_values") if isinstance(e.get("field_values"), dict) else {}
        su = fv.get("StatusUpdated") if isinstance(fv.get("StatusUpdated"), int) else None
        order = (su is not None, su or 0, r.timestamp, r.partition, r.offset, pos)
        row = (e.get("entry_id"), fv.get("Status"), fv.get("Completed"), su, r.partition, r.offset, pos)
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    got = {r.entity_key: (r.entry_id, r.status, r.completed, r.status_updated, r.partition, r.offset, r.pos)
           for r in envelopes.entity_current_state(spark, base_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def _tokens_of(v):
    from brute import tokens

    return tokens(decode(v))


def test_changelog_compacted_values(spark, base_dir, log_pd):
    import datetime as dt

    recs = log_pd[log_pd.topic == "lines.raw"]
    per = collections.Counter()
    for v, ts in zip(recs.value, recs.timestamp):
        hour = ts.to_pydatetime().astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for t in _tokens_of(v):
            per[(hour, t)] += 1
    running, want = collections.Counter(), {}
    for (hour, word) in sorted(per):
        running[word] += per[(hour, word)]
        want[(hour, word)] = running[word]
    got = {(r.batch.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.batch.tzinfo else r.batch, r.word): r["count"]
           for r in words.changelog_compacted(spark, base_dir).collect()}
    assert got == want


def test_count_scan_sink_and_dedupe(spark, base_dir, log_pd):
    cl = log_pd[log_pd.topic == "counts.changelog"]
    want = {(r.partition, r.offset): (decode(r.key), int.from_bytes(r.value, "big", signed=True)
                                      if r.value is not None and len(r.value) == 8 else None) for r in cl.itertuples()}
    got = {(r.partition, r.offset): (r.word, r["count"]) for r in words.count_topic_scan(spark, base_dir).collect()}
    assert got == want
    counts = {r.word: r["count"] for r in words.word_count(spark, base_dir).collect()}
    sink = {bytes(r.key).decode(): int.from_bytes(r.value, "big", signed=True)
            for r in records.count_changelog_sink(spark, base_dir).collect()}
    assert sink == counts
    raw = pq.read_table(os.path.join(base_dir, "topic_log.parquet")).to_pandas()
    copies = raw.groupby(["topic", "partition", "offset"]).size().to_dict()
    got_d = {(r.topic, r.partition, r.offset): r.copies for r in records.dedupe_records(spark, base_dir).collect()}
    assert got_d == copies


def test_streaming_jobs_equal_batch(spark, base_dir):
    from topiclens.plans import lines

    wc = {r.word: r["count"] for r in jobs.word_count_job(spark, base_dir).collect()}
    assert wc == {r.word: r["count"] for r in words.word_count(spark, base_dir).collect()}
    rc = {r.word: r["count"] for r in jobs.running_count(spark, base_dir).collect()}
    assert rc == wc
    li = sorted(tuple(r) for r in jobs.line_ingest_job(spark, base_dir).collect())
    assert li == sorted(tuple(r) for r in lines.ingest_lines(spark, base_dir).collect())
    kl = sorted(tuple(r) for r in jobs.keyed_line_ingest_job(spark, base_dir).collect())
    assert kl == sorted(tuple(r) for r in lines.ingest_keyed_lines(spark, base_dir).collect())
