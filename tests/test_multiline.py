"""Envelopes over several lines, against a search line by line."""

import json
import random
from collections import defaultdict

from brute import envelope_status
from topiclens.plans import lines

SCHEMA = "file_name string, line_no long, line string"


def search(texts):
    """First and last line of every good envelope of two or more lines."""
    found, at = [], 0
    texts = [t.removesuffix("\r") for t in texts]
    texts[:1] = [t.removeprefix("﻿") for t in texts[:1]]
    while at < len(texts):
        end = None
        if texts[at].lstrip(" \t").startswith("{"):
            for last in range(at, len(texts)):
                status = envelope_status("\n".join(texts[at:last + 1]).encode())
                if status != "malformed":
                    end = last
                    if status == "ok" and last > at:
                        found.append((at + 1, last + 1))
                    break
        at = at + 1 if end is None else end + 1
    return found


def _files(spark, path, files):
    rows = [(name, i, line) for name, texts in files.items() for i, line in enumerate(texts, 1)]
    spark.createDataFrame(rows + rows[:3], SCHEMA).write.mode("append").parquet(f"{path}/line_drops.parquet")


def test_documents_are_found_like_line_by_line(spark, tmp_path):
    # Envelopes made up for the test, some of them damaged on purpose.
    rng, files = random.Random(5), {}
    for n in range(40):
        texts = []
        for _ in range(rng.randint(1, 5)):
            body = [rng.choice([{"a": 'x "{[" \\'}, {"b": {"c": [1, {"d": 2}]}}, "plain ]}", 7]) for _ in range(rng.randint(0, 3))]
            doc = json.dumps({"header": {"k": "v"}, "Body": body} if rng.random() < 0.8 else {"Body": body}, indent=rng.choice([None, 0, 1, 2])).split("\n")
            if rng.random() < 0.4:
                doc[rng.randrange(len(doc))] = rng.choice(["", "}", "{", '"', '{"header":{},"Body":[', "]}", "oops"])
            texts += doc + rng.choice([[], [""], ["a: line"], ["}"], ["{"]])
        files[f"f{n}"] = [t + rng.choice(["", "", "\r"]) for t in texts]
    files["f0"][0] = "﻿" + files["f0"][0]
    _files(spark, str(tmp_path), files)
    got = defaultdict(list)
    for r in lines.multiline_envelopes_job(spark, str(tmp_path)).orderBy("first_line").collect():
        got[r.file_name].append((r.first_line, r.last_line))
    want = {name: search(texts) for name, texts in files.items()}
    assert got == {k: v for k, v in want.items() if v} and sum(map(len, want.values())) > 20


def test_each_file_is_published_once(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    doc = ['{"header": {},', '"Body": ["one", {"b": 1.50,', '"a": 12345678901234567890123456789012345678901234567890}]}']
    _files(spark, base, {"first": ["text", *doc], "none": ["{", "x"]})
    run = lambda: sorted(map(tuple, lines.multiline_envelopes_job(spark, base, out).collect()))
    value = 'one\n{"a":12345678901234567890123456789012345678901234567890,"b":1.5}'
    # Stands for a run that took up a file and died before it published.
    spark.createDataFrame([("first",)], "file_name string").write.parquet(f"{out}/files/run=1")
    assert run() == run() == [("first", 2, 4, value)]
    _files(spark, base, {"first": doc, "second": doc, "gap": doc})
    assert run() == [("first", 2, 4, value), ("gap", 1, 3, value), ("second", 1, 3, value)]


def test_a_missing_line_breaks_a_document(spark, tmp_path):
    rows = [("f", 1, '{"header": {},'), ("f", 3, '"Body": []}'), ("g", 5, "{"), ("g", 6, '"header": null, "Body": []}'), ("h", 1, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/line_drops.parquet")
    assert [tuple(r) for r in lines.multiline_envelopes_job(spark, str(tmp_path)).collect()] == [("g", 5, 6, "")]
