"""Properties over generated inputs."""

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import decode, envelope_status
from topiclens.operators import envelopes as E

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
texts = st.lists(st.one_of(st.none(), st.text(alphabet="aB_ 1.!é\n\tİK'", max_size=30)), max_size=12)


def _records(spark, values, topic="t"):
    rows = [(topic, 0, i, None, None if v is None else bytearray(v.encode()),
             datetime(2026, 3, 3, i % 24, tzinfo=timezone.utc)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.binary(max_size=12)), max_size=10))
def test_decode_then_encode(spark, values):
    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b in values], "b binary")
    from topiclens.functions.text import decode_utf8, encode_utf8
    got = [r.e for r in df.select(encode_utf8(decode_utf8("b")).alias("e")).collect()]
    assert [None if g is None else bytes(g) for g in got] == \
        [None if b is None else decode(b).encode() for b in values]


json_docs = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-2**70, 2**70), st.text(max_size=5)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["header", "Body", "a"]), inner, max_size=3)),
    max_leaves=8)


@SETTINGS
@given(docs=st.lists(st.one_of(json_docs.map(lambda d: __import__("json").dumps(d)), st.text(max_size=12)), max_size=8))
def test_every_envelope_gets_one_status(spark, docs):
    st_rows = E.envelope_status(_records(spark, docs)).collect()
    assert len(st_rows) == len(docs)
    assert {r.offset: r.status for r in st_rows} == {i: envelope_status(d.encode()) for i, d in enumerate(docs)}


@SETTINGS
@given(docs=st.lists(st.one_of(json_docs.map(lambda d: __import__("json").dumps(d)),
                               st.text(alphabet='{}[],:"a1 ', max_size=10)), max_size=8))
def test_parsed_flag_matches_strict_parser(spark, docs):
    from brute import strict_json

    recs = _records(spark, docs)
    got = {r.offset: r.p for r in E.parse_envelopes(recs).select("offset", F.col("doc").isNotNull().alias("p")).collect()}
    assert got == {i: strict_json(d)[0] for i, d in enumerate(docs)}


@SETTINGS
@given(offsets=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300), st.integers(-50, 50)), min_size=1, max_size=60,
                        unique_by=lambda t: (t[0], t[1])),
       width=st.integers(1, 40))
def test_block_helpers_match_plain_order(spark, offsets, width):
    from topiclens.operators.ordered import dense_position, max_before, previous_row

    df = spark.createDataFrame(offsets, "p int, o long, v long")
    blk = F.floor(F.col("o") / width)
    prev = {(r.p, r.o): r.prev_v for r in previous_row(df, ["p"], ["o"], blk, ["v"]).collect()}
    mx = {(r.p, r.o): r.m for r in max_before(df, ["p"], ["o"], blk, "v", "m").collect()}
    pos = {(r.p, r.o): r.position for r in dense_position(df, ["p"], ["o"], blk).collect()}
    for p in {t[0] for t in offsets}:
        seq = sorted((o, v) for q, o, v in offsets if q == p)
        for i, (o, v) in enumerate(seq):
            assert prev[(p, o)] == (seq[i - 1][1] if i else None)
            assert mx[(p, o)] == (max(x for _, x in seq[:i]) if i else None)
            assert pos[(p, o)] == i
