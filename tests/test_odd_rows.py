"""Brute-force checks on the small tables with NULLs, repeated rows and repeated keys."""

import collections
import os

import pyarrow.parquet as pq

from brute import decode, envelope_status, tokens
from topiclens.plans import envelopes, words


def _log(odd_dir):
    t = pq.read_table(os.path.join(odd_dir, "topic_log.parquet")).to_pandas()
    return t.drop_duplicates(["topic", "partition", "offset"])


def test_word_count_on_odd_rows(spark, odd_dir):
    log = _log(odd_dir)
    want = collections.Counter()
    for v in log[log.topic == "lines.raw"].value:
        want.update(tokens(decode(v)))
    got = {r.word: r["count"] for r in words.word_count(spark, odd_dir).collect()}
    assert got == dict(want)


def test_envelope_status_on_odd_rows(spark, odd_dir):
    log = _log(odd_dir)
    env = log[log.topic == "envelopes.raw"]
    want = {(r.partition, r.offset): envelope_status(r.value) for r in env.itertuples()}
    got = {(r.partition, r.offset): r.status for r in envelopes.envelope_status(spark, odd_dir).collect()}
    assert got == want
