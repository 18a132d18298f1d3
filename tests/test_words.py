import collections

from datetime import datetime
from pyspark.sql import functions as F

from brute import decode, tokens
from topiclens.plans import words


def _expected_counts(log_pd, topic="lines.raw"):
    c = collections.Counter()
    for v in log_pd[log_pd.topic == topic].value:
        c.update(tokens(decode(v)))
    return c


def test_word_count_matches_reference(spark, base_dir, log_pd):
    got = {r.word: r["count"] for r in words.word_count(spark, base_dir).collect()}
    assert got == dict(_expected_counts(log_pd))


def test_tokenize_and_rekey(spark, base_dir, log_pd):
    tok = words.tokenize(spark, base_dir)
    want = sum(len(tokens(decode(v))) for v in log_pd[log_pd.topic == "lines.raw"].value)
    assert tok.count() == want
    rk = words.rekey_by_word(spark, base_dir)
    assert rk.where(F.col("key") != F.col("value")).count() == 0
    regrouped = {r.key: r["count"] for r in rk.groupBy("key").count().collect()}
    assert regrouped == dict(_expected_counts(log_pd))


def test_changelog_compacted_laws(spark, base_dir, log_pd):
    cl = words.changelog_compacted(spark, base_dir).toPandas()
    wc = _expected_counts(log_pd)
    last = cl.sort_values("batch").groupby("word").tail(1).set_index("word")["count"].to_dict()
    assert last == dict(wc)
    rising = cl.sort_values(["word", "batch"]).groupby("word")["count"].apply(lambda s: s.is_monotonic_increasing)
    assert rising.all()


def test_changelog_per_record_pairs(spark, base_dir, log_pd):
    got = sorted(map(tuple, words.changelog_per_record(spark, base_dir).collect()))
    want = sorted((w, i) for w, n in _expected_counts(log_pd).items() for i in range(1, n + 1))
    assert got == want


def _changelog_reference(log_pd):
    cl = log_pd[(log_pd.topic == "counts.changelog") & log_pd.key.notna()].copy()
    cl = cl[cl.value.isna() | (cl.value.map(lambda v: v is not None and len(v) == 8))]
    cl["word"] = cl.key.map(decode)
    cl["n"] = cl.value.map(lambda v: None if v is None else int.from_bytes(v, "big", signed=True))
    return cl


def test_changelog_to_table(spark, base_dir, log_pd):
    cl = _changelog_reference(log_pd).sort_values(["offset", "timestamp", "partition"])
    last = cl.groupby("word").tail(1)
    want = {r.word: r.n for r in last.itertuples() if r.value is not None}
    got = {r.word: r["count"] for r in words.changelog_to_table(spark, base_dir).collect()}
    assert got == want


def test_monotonic_check(spark, base_dir, log_pd):
    cl = _changelog_reference(log_pd).sort_values("offset")
    want = set()
    for (_, _), g in cl.groupby(["partition", "word"]):
        prev = None
        for r in g.itertuples():
            if r.value is not None and prev is not None and prev.value is not None and r.n < prev.n:
                want.add((r.partition, r.offset, r.n, prev.n))
            prev = r
    got = {(r.partition, r.offset, r["count"], r.previous_count)
           for r in words.changelog_monotonic_check(spark, base_dir).collect()}
    assert got == want
