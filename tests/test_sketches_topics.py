import collections
import math

from pyspark.sql import functions as F

from brute import decode, tokens
from topiclens.plans import records as P


def _counts(log_pd):
    c = collections.Counter()
    for v in log_pd[log_pd.topic == "lines.raw"].value:
        c.update(tokens(decode(v)))
    return c


def test_approx_top_words_bounds(spark, base_dir, log_pd):
    exact = _counts(log_pd)
    n = sum(exact.values())
    for k in (10, 100):
        e = n / (10 * k)
        got = {r.word: r.est_count for r in P.approx_top_words(spark, base_dir, k).collect()}
        assert {w for w, c in exact.items() if c >= n / k} <= set(got)
        assert all(exact[w] >= n / k - e and abs(exact[w] - c) <= e for w, c in got.items())


def test_approx_top_words_small_capacity(spark):
    from topiclens.operators.sketches import approx_top_words

    words = ["a"] * 500 + ["b"] * 300 + [f"w{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(4)
    got = {r.word: r.est_count for r in approx_top_words(df, k=10).collect()}
    n, e = len(words), len(words) / 100
    assert set(got) >= {"a", "b"} and abs(got["a"] - 500) <= e and abs(got["b"] - 300) <= e
    assert all(w in ("a", "b") for w in got)


def test_approx_distinct(spark, base_dir, log_pd):
    exact = len(_counts(log_pd))
    est = P.approx_distinct_words(spark, base_dir).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    keys = {r.topic: r.distinct_keys for r in P.approx_distinct_keys(spark, base_dir).collect()}
    for t, g in log_pd.groupby("topic"):
        ex = g.key.dropna().map(bytes).nunique()
        assert abs(keys[t] - ex) <= 0.02 * ex


def test_approx_size_quantiles(spark, base_dir, log_pd):
    got = P.approx_size_quantiles(spark, base_dir).collect()
    for r in got:
        lens = log_pd[(log_pd.topic == r.topic)].value.dropna().map(len)
        assert (lens <= r.size_bytes).mean() >= r.q - 0.01
        assert (lens < r.size_bytes).mean() <= r.q + 0.01


def test_sample_records(spark, base_dir, log_pd):
    a = P.sample_records(spark, base_dir, 0.1, seed=7)
    b = P.sample_records(spark, base_dir, 0.1, seed=7)
    ka = sorted((r.topic, r.partition, r.offset) for r in a.collect())
    assert ka == sorted((r.topic, r.partition, r.offset) for r in b.collect())
    assert len(set(ka)) == len(ka)
    for t, g in log_pd.groupby("topic"):
        n = len(g)
        kept = sum(1 for x in ka if x[0] == t)
        assert abs(kept - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_publish_records(spark, base_dir, log_pd):
    back = P.publish_records(spark, base_dir, "lines.raw", "copy", 3).toPandas()
    src = log_pd[log_pd.topic == "lines.raw"]
    assert len(back) == len(src)
    for p, g in back.groupby("partition"):
        assert sorted(g.offset) == list(range(len(g)))
    keyed = back[back.key.notna()]
    assert (keyed.groupby(keyed.key.map(bytes)).partition.nunique() == 1).all()
    norm = lambda df: collections.Counter((None if k is None else bytes(k), None if v is None else bytes(v))
                                          for k, v in zip(df.key, df.value))
    assert norm(back) == norm(src)


def test_scans_and_codecs(spark, base_dir, log_pd):
    assert P.topic_scan(spark, base_dir, "lines.raw").count() == (log_pd.topic == "lines.raw").sum()
    assert P.topic_scan(spark, base_dir, "Lines.raw").count() == 0
    both = P.multi_topic_scan(spark, base_dir, "lines.raw,messages.numbered,lines.raw")
    assert both.count() == log_pd.topic.isin(["lines.raw", "messages.numbered"]).sum()
    dec = P.encode_records(spark, base_dir).toPandas().merge(
        log_pd, on=["topic", "partition", "offset"], suffixes=("", "_src"))
    for r in dec.itertuples():
        for a, b in ((r.value, r.value_src), (r.key, r.key_src)):
            if b is None:
                assert a is None
            else:
                assert bytes(a) == bytes(b).decode("utf-8", "replace").encode()
    lines = {r.offset: r.line for r in P.delivery_report(spark, base_dir).collect()}
    nm = log_pd[log_pd.topic == "messages.numbered"]
    for r in nm.head(5).itertuples():
        assert lines[r.offset] == (f"sent record(key={decode(r.key)} value={decode(r.value)}) "
                                   f"metadata(partition={r.partition}, offset={r.offset})")
    audit = P.audit_lines(spark, base_dir, "lines.raw").where(F.col("line").contains(",Key: null,")).count()
    assert audit == (log_pd[log_pd.topic == "lines.raw"].key.isna()).sum()


def test_approx_distinct_large_cardinality(spark):
    from topiclens.operators.sketches import approx_distinct

    df = spark.range(0, 500_000, numPartitions=8).select((F.col("id") * 7919).cast("string").alias("w"))
    est = approx_distinct(df.unionByName(df), "w", name="n").first()[0]
    assert abs(est - 500_000) <= 0.02 * 500_000
    grouped = {r.g: r.n for r in approx_distinct(
        df.withColumn("g", F.length("w") % 2), "w", ["g"], "n").collect()}
    exact = {r.g: r.c for r in df.withColumn("g", F.length("w") % 2).groupBy("g").agg(
        F.countDistinct("w").alias("c")).collect()}
    assert all(abs(grouped[g] - exact[g]) <= 0.02 * exact[g] for g in exact)
