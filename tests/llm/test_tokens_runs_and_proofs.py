"""Token counts, periodic runs and hash trees against brute force. All texts are made up."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from topiclens.llm import periodic_runs
from topiclens.llm.merkle import folded_root, merkle_proofs, proof_digest, row_digest
from topiclens.llm.token_counts import count_in_chunks, token_counts

ODD = [None, "", " \n\t", "one", "é ☃ 😀 ▁x </s><s>", "a" * 70_000, "again and again " * 6_000, "x\x00y", "Same text", "Same text"]
SCHEMA = "doc_id long, text string, id string, row string, part string, proof string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under ids that repeat or are missing, with columns named like internal ones."""
    rows = [(None if i == 3 else i // 2, text, "i", "r", "p", "q") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunks_give_the_tokens_of_the_whole_text(model_file):
    model, rng = SentencePieceProcessor(model_file=model_file), random.Random(3)
    for _ in range(400):
        letters = rng.choice(["ab ", "aaaa b", "the cat sat ", " \n\t", "é☃😀a 漢", "0123 ", "=-_ "])
        unit = "".join(rng.choices(letters, k=rng.randint(1, 300)))
        text = (unit * rng.randint(1, 9))[:500]
        assert count_in_chunks(model, text.encode(), rng.choice([5, 40, 100]), rng.choice([1, 16])) == len(model.encode(text))


def test_token_counts_of_odd_texts(docs, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    found = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, model_file, limit=1000).collect())
    sizes = [(len((t or "").encode()), len(model.encode(t or ""))) for t in ODD]
    assert found == sorted((b, n, n > 1000) for b, n in sizes)
    assert token_counts(docs.limit(0), model_file).count() == 0


def runs_by_hand(items):
    found = {}
    for period in range(1, len(items) // 2 + 1):
        same = [int(a == b) for a, b in zip(items, items[period:])]
        edges = np.flatnonzero(np.diff([0, *same, 0]))
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if last - first >= period:
                found.setdefault((first, last + period), period)
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def nested_repeats(rng, depth, letters):
    if not depth or rng.random() < 0.2:
        return rng.choices(range(letters), k=rng.randint(1, 12))
    part = nested_repeats(rng, depth - 1, letters)
    items = part * rng.choice([1, 2, 2, 3, 5, 9]) + part[:rng.randrange(len(part) + 1)]
    items += nested_repeats(rng, depth - 1, letters) if rng.random() < 0.4 else []
    return (items * rng.choice([1, 1, 2]))[:600]


@pytest.mark.parametrize("scale", [2, 8])
def test_every_run_is_found(monkeypatch, scale):
    monkeypatch.setattr(periodic_runs, "FIRST_SCALE", scale)
    rng = random.Random(scale)
    for _ in range(400):
        items = nested_repeats(rng, rng.randint(0, 4), rng.choice([1, 2, 2, 3, 5]))
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(items)).tolist()] == runs_by_hand(items)
    # Words of the Thue-Morse sequence defeat simple polynomial hashes.
    items = [i.bit_count() % 2 for i in range(3000)]
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(items)).tolist()] == runs_by_hand(items)


def test_runs_of_odd_texts(docs):
    found = [(len(r.runs), r.runs[0] if r.runs else None, r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()]
    assert sum(n for n, _, _ in found) == 1
    assert (1, (0, 18_000, 3), "again and again") in found
    assert sorted(c for _, _, c in found) == sorted("again and again" if t and t.startswith("again") else " ".join((t or "").split()) for t in ODD)
    none = [r for r in periodic_runs.run_report(docs).collect() if not r.n_runs]
    assert {(r.start, r.length, r.period, r.exponent_milli, r.runs_sha256) for r in none} == {(None,) * 4 + (sha256(b"").hexdigest(),)}
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree_by_hand(leaves):
    """Root, and the digests beside each leaf's way up."""
    ways, under, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    ways[leaf].append(("".join(level[j] for j in run if j < i), "".join(level[j] for j in run if j > i)))
        level, under = [digest(*(level[j] for j in run)) for run in runs], [[leaf for j in run for leaf in under[j]] for run in runs]
    return level[0], ways


def test_proofs_are_those_of_one_tree(spark):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "hot": 2900, "z": 28}
    rows = [(group, i, f"text {group} {i}", "x", "y") for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string, root string, tree string").repartition(5)
    docs = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = merkle_proofs(docs, "source", "doc_id")
    assert found.columns == ["source", "doc_id", "text", "tree", "leaf", "group_root", "root", "proof"]
    found = found.withColumns({"folded": folded_root(F.col("leaf"), F.col("proof")), "summary": proof_digest(F.col("proof")),
                               "wrong": folded_root(F.sha2("text", 256), F.col("proof"))})
    found = {(r.source, r.doc_id): r for r in found.collect()}
    trees = {}
    for group, n in sizes.items():
        name = "-" if group is None else f"{len(group)}:{group}"
        texts = [(str(i), f"text {group} {i}") for i in range(n)]
        trees[group] = tree_by_hand([digest(f"{len(i)}:{i}", name, f"{len(t)}:{t}") for i, t in texts])
    root, tops = tree_by_hand([r for r, _ in trees.values()])
    assert len(found) == len(rows)
    for (group, (group_root, ways)), top in zip(trees.items(), tops):
        for i, way in enumerate(ways):
            r = found[group, i]
            assert (r.group_root, r.root, r.folded, r.proof) == (group_root, root, root, way + top)
            assert r.summary == digest(*(left + right for left, right in way + top)) and r.wrong != root


def test_proofs_of_odd_rows(docs):
    rows = docs.select("doc_id", "id", "text", row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = merkle_proofs(rows, "doc_id", "id").withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(ODD) and all(r.folded == r.root for r in found)
    assert merkle_proofs(rows.limit(0), "doc_id", "id").count() == 0
    one = merkle_proofs(rows.where("text = 'one'"), "doc_id", "id").first()
    assert one.leaf == one.group_root == one.root and one.proof == []
