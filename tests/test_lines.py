import os

import pytest

from topiclens.plans import lines as P
from topiclens.session import work_dir
from topiclens.sources import line_files as L


def _frame(spark, lines):
    return spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_keyed_split_rules(spark):
    # made-up lines for the test, including ones without a separator
    d = L.distinct_lines(_frame(spark, ["a:b:c", ":x", "k:", "none", "tab\there", "crlf:v\r", ""]))
    got = [(r.key, r.value) for r in L.split_keyed(d).orderBy("line_no").collect()]
    assert got == [("a", "b:c"), ("", "x"), ("k", ""), (None, "none"), (None, "tab\there"), ("crlf", "v"), (None, "")]
    rej = [(r.line, r.empty) for r in L.keyed_line_rejects(d).orderBy("line_no").collect()]
    assert rej == [("none", False), ("tab\there", False), ("", True)]


def test_strict_keyed_split_fails(spark):
    d = L.distinct_lines(_frame(spark, ["a:b", "nokey"]))
    with pytest.raises(Exception):
        L.split_keyed(d, strict=True).collect()


def test_ingest_and_stats_match(spark, base_dir, lines_pd):
    d = lines_pd.drop_duplicates(["file_name", "line_no"]).copy()
    d["text"] = d.line.map(lambda s: s[:-1] if s.endswith("\r") else s)
    got = P.ingest_lines(spark, base_dir).toPandas()
    assert len(got) == len(d) and got.key.isna().all()
    m = got.merge(d, on=["file_name", "line_no"])
    assert (m.value == m.text).all()
    keyed = P.ingest_keyed_lines(spark, base_dir).toPandas().merge(d, on=["file_name", "line_no"])
    for r in keyed.itertuples():
        if ":" in r.text:
            k, v = r.text.split(":", 1)
            assert (r.key, r.value) == (k, v)
        else:
            assert r.key is None and r.value == r.text
    stats = P.line_file_stats(spark, base_dir).toPandas().set_index("file_name")
    for f, g in d.groupby("file_name"):
        s = stats.loc[f]
        first = g[g.line_no == 1].line
        assert (s.lines, s.max_line_no, s.empty_lines, s.unkeyed_lines, s.crlf_lines) == \
            (len(g), g.line_no.max(), (g.text == "").sum(), (~g.text.str.contains(":", regex=False)).sum(),
             g.line.str.endswith("\r").sum())
        assert bool(s.bom) == bool(len(first) and first.iloc[0].startswith("﻿"))


def test_read_line_files(spark):
    folder = work_dir(spark, "drop")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("k:v\r\nsecond\n\nlast")
    rows = L.read_line_files(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "k:v\r"), (2, "second"), (3, ""), (4, "last")]
    assert rows[0].file_name.endswith("a.txt")
