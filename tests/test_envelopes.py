import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from brute import decode, envelope_status, render, strict_json
from topiclens.operators import envelopes as E
from topiclens.plans import envelopes as P

# Made-up envelopes for the test, many deliberately malformed:
# (value, status, rendered lines for ok rows)
CASES = [
    ('{"header":{},"Body":[{"z":3000000001,"a":1.50},{"b":[]}]}', "ok", '{"a":1.5,"z":3000000001}\n{"b":[]}'),
    ('{"header":{},"Body":[]}', "ok", ""),
    ('{"header":{},"Body":["a\\nb",1,true,[2]]}', "ok", "a\nb\n1\ntrue\n[2]"),
    ('{"header":{},"Body":[{"a":null}]}', "ok", '{"a":null}'),
    ('{"header":{},"Body":[9007199254740993]}', "ok", "9007199254740993"),
    ('{"header":null,"Body":[1]}', "ok", "1"),
    ('{"header":{},"Body":[1],"Body":[2]}', "ok", "2"),
    (' \n{"header":{},"Body":[1]}\t ', "ok", "1"),
    ('{"header":', "malformed", None),
    ("{'header':{},'Body':[1]}", "malformed", None),
    ('{"header":{},"Body":[1]} junk', "malformed", None),
    ('{"header":{},"Body":[1]}]', "malformed", None),
    ('{"header":{},"Body":[1]}}', "malformed", None),
    ("42", "malformed", None),
    ("", "malformed", None),
    ('[{"header":{},"Body":[1]}]', "root_array", None),
    ('{"Body":[1]}', "bad_header", None),
    ('{"header":"x","Body":[1]}', "bad_header", None),
    ('{"header":{},"body":[1]}', "bad_body", None),
    ('{"header":{},"Body":null}', "bad_body", None),
    ('{"header":{},"Body":{}}', "bad_body", None),
    ('{"header":{},"Body":[1,null]}', "null_element", None),
    (None, "null_value", None),
]


def _records(spark, values):
    rows = [("envelopes.raw", 0, i, bytearray(b"k"), None if v is None else bytearray(v.encode()),
             datetime(2026, 3, 3, tzinfo=timezone.utc)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")


def test_status_and_lines_fixtures(spark):
    recs = _records(spark, [c[0] for c in CASES])
    st = {r.offset: r.status for r in E.envelope_status(recs).collect()}
    assert [st[i] for i in range(len(CASES))] == [c[1] for c in CASES]
    lines = {r.offset: r.lines for r in E.body_lines(E.good_envelopes(recs)).collect()}
    assert lines == {i: c[2] for i, c in enumerate(CASES) if c[1] == "ok"}
    assert {r.key for r in E.body_lines(E.good_envelopes(recs)).collect()} == {"k"}


def test_rejects_and_drop_malformed(spark):
    recs = _records(spark, [c[0] for c in CASES])
    rej = {r.offset: r.status for r in E.envelope_rejects(recs).collect()}
    assert rej == {i: c[1] for i, c in enumerate(CASES) if c[1] not in ("ok", "malformed")}
    kept = {r.offset for r in E.drop_malformed(recs).collect()}
    assert kept == {i for i, c in enumerate(CASES) if c[1] != "malformed"}


def test_status_matches_strict_parser(spark, base_dir, log_pd):
    env = log_pd[log_pd.topic == "envelopes.raw"]
    want = {(r.partition, r.offset): envelope_status(r.value) for r in env.itertuples()}
    got = {(r.partition, r.offset): r.status for r in P.envelope_status(spark, base_dir).collect()}
    assert got == want


def _same_json(a, b):
    return a == b or strict_json(a)[1] == strict_json(b)[1]


def test_body_lines_and_rows_match(spark, base_dir, log_pd):
    env = log_pd[log_pd.topic == "envelopes.raw"]
    want = {}
    for r in env.itertuples():
        if envelope_status(r.value) == "ok":
            want[(r.partition, r.offset)] = [render(e) for e in json.loads(decode(r.value))["Body"]]
    got = {(r.partition, r.offset): r.lines for r in P.envelope_body_lines(spark, base_dir).collect()}
    assert set(got) == set(want)
    rows = P.envelope_body_rows(spark, base_dir).toPandas().sort_values(["partition", "offset", "pos"])
    per = rows.groupby(["partition", "offset"])["entry"].apply(list).to_dict()
    for k, entries in want.items():
        assert len(per.get(k, [])) == len(entries)
        assert all(_same_json(a, b) for a, b in zip(per.get(k, []), entries))
        assert got[k] == "\n".join(per.get(k, []))


def test_typed_and_time_fields(spark):
    doc = {
        "header": {"tx_times": "2021-03-0410:11:12", "transaction_id": "20210304101112854", "batch_size": "2"},
        "Body": [
            {"entry_id": "5", "entity_key": "e1", "field_values": {"Status": " Done ", "Completed": "true",
             "MaxNumAutoRetries": 99999999999, "StatusUpdated": 1600000000123},
             "location": "1,2,3", "tags": ["a", "b"], "time": "2021-03-04T10:11:12.039-05:00"},
            {"entry_id": 9223372036854775808, "time": "2021-03-04 10:11:12"},
            7,
        ],
    }
    recs = _records(spark, [json.dumps(doc)])
    good = E.good_envelopes(recs)
    typed = E.typed_fields(E.object_entries(good)).orderBy("pos").collect()
    assert len(typed) == 2
    a, b = typed
    assert (a.entry_id, a.entity_key, a.status, a.completed, a.max_retries, a.status_updated, a.location, a.tags) == \
        (5, "e1", " Done ", True, None, 1600000000123, "1,2,3", ["a", "b"])
    assert b.entry_id is None and b.entity_key is None
    times = E.time_fields(E.object_entries(good, keep=E.ID + ["header"])).orderBy("pos").collect()
    t = times[0]
    assert t.tx_time == datetime(2021, 3, 4, 10, 11, 12)
    assert t.tx_id_time == datetime(2021, 3, 4, 10, 11, 12, 854000)
    assert t.entry_time.astimezone(timezone.utc) == datetime(2021, 3, 4, 15, 11, 12, 39000, tzinfo=timezone.utc)
    assert t.updated.astimezone(timezone.utc) == datetime(2020, 9, 13, 12, 26, 40, 123000, tzinfo=timezone.utc)
    assert times[1].entry_time is None


def test_header_and_batch_size(spark):
    docs = [
        '{"header":{"transaction_id":"1","batch_size":"2","n":3,"o":{"x":1},"z":null},"Body":[1,2]}',
        '{"header":{"batch_size":"500"},"Body":[1,2]}',
        '{"header":{"batch_size":" 2"},"Body":[1,2]}',
        '{"header":null,"Body":[]}',
    ]
    good = E.good_envelopes(_records(spark, docs))
    h = {r.offset: r for r in E.envelope_header(good).collect()}
    assert h[0].header == {"transaction_id": "1", "batch_size": "2", "n": "3", "o": '{"x":1}', "z": None}
    assert h[0].transaction_id == "1" and h[0].source_system is None
    assert h[3].header is None
    bad = {r.offset: (r.batch_size, r.entries) for r in E.batch_size_check(good).collect()}
    assert bad == {1: ("500", 2), 2: (" 2", 2), 3: (None, 0)}


def test_entity_state_and_entry_dedupe(spark):
    docs = [
        '{"header":{},"Body":[{"entity_key":"a","entry_id":1,"field_values":{"StatusUpdated":5,"Status":"x"}},'
        '{"entity_key":"b","entry_id":2}]}',
        '{"header":{},"Body":[{"entity_key":"a","entry_id":1,"field_values":{"StatusUpdated":5,"Status":"x"}},'
        '{"entity_key":"a","entry_id":3,"field_values":{"StatusUpdated":4}}, {"entity_key":7,"entry_id":4}]}',
    ]
    good = E.good_envelopes(_records(spark, docs))
    st = {r.entity_key: (r.entry_id, r.offset, r.pos) for r in E.latest_per_entity(E.entity_candidates(good)).collect()}
    assert st == {"a": (1, 1, 0), "b": (2, 0, 1)}
    dd = {r.entry_id: (r.first_offset, r.first_pos, r.copies) for r in E.entry_dedupe(good).collect()}
    assert dd == {1: (0, 0, 2), 2: (0, 1, 1), 3: (1, 1, 1), 4: (1, 2, 1)}


def test_field_paths(spark):
    docs = ['{"header":{},"Body":[{"a":{"b":[1,{"c":2.5}],"e":{}},"d":null},{"a":{"b":[]}},"s"]}']
    good = E.good_envelopes(_records(spark, docs))
    got = {(r.path, r.type): r.entries for r in E.field_paths(good).collect()}
    assert got == {("a.b[*]", "integer"): 1, ("a.b[*].c", "decimal"): 1, ("a.e", "object"): 1,
                   ("d", "null"): 1, ("a.b", "array"): 1}


def test_line_feeds_and_decimals_are_told_apart(spark):
    # made-up values for the test, all but the last entry slightly wrong
    docs = ['{"header":{"batch_size":"1\\n","tx_times":"2026-03-0210:00:00\\n"},"Body":[{"entry_id":5.0,"n":1.0,"e":1e3}]}',
            '{"header":{"batch_size":"1","tx_times":"2026-03-0210:00:00"},"Body":[{"entry_id":5,"n":1}]}']
    good = E.good_envelopes(_records(spark, docs))
    assert [r.offset for r in E.batch_size_check(good).collect()] == [0]
    times = {r.offset: r.tx_time for r in E.time_fields(E.object_entries(good, keep=E.ID + ["header"])).collect()}
    assert times[0] is None and times[1] is not None
    assert [(r.entry_id, r.first_offset, r.copies) for r in E.entry_dedupe(good).collect()] == [(5, 1, 1)]
    assert {(r.path, r.type) for r in E.field_paths(good).collect()} == {
        ("entry_id", "decimal"), ("n", "decimal"), ("e", "decimal"), ("entry_id", "integer"), ("n", "integer")}


def test_parse_json_records(spark):
    # made-up values for the test, several deliberately not one JSON text
    recs = _records(spark, ['{"b":1,"a":[1.50]}', "42", '{"a":1} x', None, '{"a":1,"a":2}',
                            '{"a":1}]', "1, 2", "1],[2", " null ", "", '"s"'])
    got = {r.offset: (r.parsed, r.json) for r in E.parse_envelopes(recs).select(
        "offset", F.col("doc").isNotNull().alias("parsed"), F.to_json("doc").alias("json")).collect()}
    assert got == {0: (True, '{"a":[1.5],"b":1}'), 1: (True, "42"), 2: (False, None), 3: (False, None),
                   4: (True, '{"a":2}'), 5: (False, None), 6: (False, None), 7: (False, None),
                   8: (True, "null"), 9: (False, None), 10: (True, '"s"')}


def test_parse_json_records_match_strict_parser(spark, base_dir, log_pd):
    env = log_pd[log_pd.topic == "envelopes.raw"]
    want = {(r.partition, r.offset): strict_json(decode(r.value)) if r.value is not None else (False, None)
            for r in env.itertuples()}
    for r in P.parse_json_records(spark, base_dir).collect():
        ok, value = want[(r.partition, r.offset)]
        assert r.parsed == ok
        assert (r.json is None) == (not ok)
        if ok:
            assert json.loads(r.json) == value
