"""Text operators against brute force on small rows. All texts are made up."""

import hashlib
import math
import os
import re
import time
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from topiclens.llm.boilerplate import remove_boilerplate
from topiclens.llm.components import connected_components
from topiclens.llm.decontamination import benchmark_leaks, nearest, without_leaks
from topiclens.llm.fingerprints import edit_report, stored_lexicon
from topiclens.llm.near_duplicates import near_duplicate_groups, one_per_group
from topiclens.llm.page_text import main_text
from topiclens.llm.personal_data import personal_data_report
from topiclens.llm.pieces import Encoder, encode_documents, load_vocabulary
from topiclens.llm.shards import balanced_shards
from topiclens.llm.web_archives import archive_pages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, line string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, and columns with names the operators use."""
    rng = np.random.default_rng(5)
    words = ["w" + "".join(rng.choice(list("abcdefgh"), 4)) for _ in range(400)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, 80))
        for edits in (0, 0, 1, 2, 4):
            own = list(base)
            for at in rng.integers(0, 80, edits):
                own[at] = "other"
            texts.append(" ".join(own[:40]) + "\n" + " ".join(own[40:]))
    texts += [None, "", "  \n", "one", "ONE", "two words", "é ☃ 😀", "x" * 70_000, " ".join(words * 40)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 7}", len(t or ""), "k", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def groups_by_hand(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in product(sets, sets):
        if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicate_groups(docs, size, percent):
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs, size, percent).collect()}
    assert got == groups_by_hand(texts_of(docs), size, percent)


def test_one_document_of_each_group_stays(docs):
    want = {i for i, (_, g) in groups_by_hand(texts_of(docs), 5, 80).items() if i == g}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_components_of_random_links(spark):
    rng = np.random.default_rng(11)
    links = [tuple(map(int, x)) for x in rng.integers(0, 120, (70, 2))]
    want = {i: i for pair in links for i in pair if pair[0] != pair[1]}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect())) == want


def test_fingerprints_and_edited_versions(spark):
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(words[i % 7:30 + i % 9]) + f" own{i}" for i in range(60)] + [" ".join(words[:31]) + " own0", "", None, "!!"]
    rows = [(i, i, t, (t or "")[:-9] + " changed", i + 1) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(rows + rows[:1], "doc_id long, key long, text string, edited string, next_key long")
    terms = stored_lexicon(rows, "text")
    out = edit_report(rows, terms).collect()
    got = {r.doc_id: r for r in out}
    assert len(out) == len(got) == len(texts)
    for i, text in enumerate(texts):
        edited = (text or "")[:-9] + " changed"
        assert got[i].n_chars == len(text or "") and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert {got[j].fingerprint for j in same} == {got[i].fingerprint}
    assert got[61].near_next == 1 and got[63].near_next == 0 and got[61].fingerprint != got[63].fingerprint


def test_personal_data(spark):
    texts = ["call +1 (706) 555-3138 or a.b@c.example.org, x@y.zz%q@r.st", "card 4111 1111 1111 1111 no 4111 1111 1111 1112", "ip 10.0.0.255 not 10.0.0.256",
             "IBAN GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789", "id 123-45-6789", "😀 a@b.c", None, "", "1" * 30_000]
    got = {r.doc_id: r for r in personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].spans == "email:26:43,email:45:51,email:51:58,phone:5:22" and got[1].spans == "card:5:24"
    assert got[2].spans == "ip:3:13" and got[3].n_iban == 1 and got[4].n_ssn == 1 and got[5].n_ssn == 0
    assert got[6].spans == "email:2:7" and {got[i].spans for i in (7, 8, 9)} == {""}
    assert got[2].base_sha256 == hashlib.sha256(b"ip:3:13").hexdigest()


def test_shards(docs):
    texts, got = texts_of(docs), balanced_shards(docs.unionByName(docs.where("doc_id < 3")), shards=4).collect()
    assert len(got) == len(texts) + 3 and all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in got)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"own text number {i} that is long enough\nAll rights reserved.", f"s{i}") for i in range(9)]
    rows += [(i, "a copied article\nof two lines", f"s{i}") for i in range(20, 29)] + [(40, None, "s1"), (41, "", None)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[3] == "own text number 3 that is long enough" and got[20] == "a copied article\nof two lines" and got[40] is None and got[41] == ""


def test_notices_go_whatever_share_they_make_up(spark):
    notice = "All rights reserved by the owners of this page and of everything on it."
    rows = [(i, f"page {i}\n{notice}", f"s{i}") for i in range(9)] + [(10, notice, "s1")]
    rows += [(i, f"a copied article\nof two lines\n{notice}", f"s{i}") for i in range(20, 29)]
    got = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), removed_col="n").collect()}
    assert (got[3].text, got[3].n) == ("page 3", 1) and got[10].text == ""
    assert (got[20].text, got[20].n) == ("a copied article\nof two lines", 1)


def edits_by_hand(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row, old = [i], row
        for j, t in enumerate(text, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (p != t)))
    return min(row)


def test_edit_distance_to_substrings():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = ("".join(rng.choice(list("abc"), n)) for n in rng.integers(1, 12, 2))
        assert nearest(a, b)[0] == edits_by_hand(a, b)


def test_benchmark_leaks(spark):
    item = "which of these rivers flows through the made up town of the test question"
    rows = [(1, f"before {item.upper()}\nafter"), (2, item.replace("river", "rver").replace("town", "tiwn")), (3, "which of these rivers flows"), (4, None), (5, "")]
    docs_ = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(docs_, bench).collect()} == {(1, 7, 0), (2, 7, 2)}
    assert {r.doc_id for r in without_leaks(docs_, bench).collect()} == {3, 4, 5}


def test_short_benchmark_items(spark):
    # The questions are made up for this test.
    bench = spark.createDataFrame([(1, "Who built the old mill?"), (2, "mill"), (3, " ")], "item_id long, text string")
    docs_ = spark.createDataFrame([(1, "Quiz: who  built the old mill? A miller."), (2, "a miller, a windmill"), (3, "Who built the odd mill?")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits, r.item_chars) for r in benchmark_leaks(docs_, bench).collect()}
    assert got == {(1, 1, 0, 23), (1, 2, 0, 4), (3, 2, 0, 4)}
    assert {r.doc_id for r in without_leaks(docs_, bench).collect()} == {2, 3}


def test_page_text_in_wrappers_with_telling_names():
    story = "<p>A long first paragraph, with commas, of the story itself.</p><p>A second one, also long enough, to count.</p>"
    text = "A long first paragraph, with commas, of the story itself.\nA second one, also long enough, to count."
    assert main_text(f'<div class="layout has-sidebar"><article>{story}</article><div class="sidebar">Other, things.</div></div>') == text
    assert main_text(f'<div class="post comments-open">{story}<div id="comments"><p>I, like, it.</p></div></div>') == text
    assert main_text(f'<form id="page"><div>{story}</div><div class="search">Find</div></form>') == text
    assert main_text(f'<div>{story}</div><div id="comments">{"<p>I, like, it, very much.</p>" * 9}</div>') == text
    assert main_text(f"<body><section>{story}</section><section>Short.</section><section>{story}</section></body>") == f"{text}\nShort.\n{text}"


def test_page_text():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy, now, this.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph, <b>bold</b>.<p>Second<br>line</article><div id="comments"><p>I, like, it.</p></div><footer>f</footer>"""
    assert main_text(page) == "A & B\nFirst paragraph, bold.\nSecond line"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("<div>" * 3000 + "<p>deep</p>") == "deep"
    assert main_text("<p>" + "<b>" * 5000 + "bold") == "bold"


def test_pieces_are_the_best_path_and_decode(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = Encoder(load_vocabulary(model))
    scores = encoder.vocabulary.scores
    for word in (" hello", " tokenization", "  x", " aaaa"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max((best[a] + scores[word[a:end]] for a in range(end) if word[a:end] in scores), default=-math.inf))
        assert math.isclose(sum(scores[encoder.pieces[i].decode()] for i in encoder.segment(word)), best[-1])
    assert all(r.exact for r in encode_documents(docs, model).collect())


def test_new_words_cost_little_more_than_reading_them():
    rng = np.random.default_rng(6)
    words = [" " + "".join(rng.choice(list("etaoinshrdlu"), 9)) for _ in range(3000)]
    encoder = Encoder(load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))

    def seconds(read):
        took = []
        for _ in range(7):
            start = time.process_time()
            for word in words:
                read(word)
            took.append(time.process_time() - start)
        return min(took)

    assert seconds(encoder.segment) < 3.8 * seconds(lambda word: list(encoder.automaton.iter(word)))


def test_odd_texts_decode_to_themselves(spark):
    texts = ["", None, " ", "a  b   ", "\n\n x", "日本 \U0001F600\U0001F600 x", "\U0001F600", "\x00 a", "▁a", "x" * 3000]
    got = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(got) == len(texts) and all(r.exact and r.n_tokens == len(r.token_ids) for r in got)
    assert [r.n_tokens for r in got if not texts[r.doc_id]] == [0, 0]


def test_archives_give_back_every_payload(spark):
    odd = "ab\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n" * 9
    pages = [(1, "u\r\n v", "x" * 150_000), (2, None, None), (3, "a", "short"), (4, "b", "short"), (5, "c", odd), (6, "c", odd), (7, "", "é" * 70_000), (8, "", "WARC/1.1\r\n" * 3)]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 5) if i == 6 else ("response", None))


def test_archives_keep_repeated_rows_and_rows_without_id(spark):
    long, short = "x" * 150_000, "y" * 200
    marked = long + "\nWARC/1.1\r\n"
    pages = [(1, "a", long), (1, "a", long), (2, "b", long), (3, "c", "tiny"), (3, "c", "tiny"), (4, "d", marked), (None, "e", short), (None, "e", short), (None, "f", None)]
    got = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    key = lambda i, html: (i or 0, len(html or ""), hashlib.sha256((html or "").encode()).hexdigest())
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in got) == sorted(key(i, html) for i, _, html in pages)
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in got if r.record_type == "revisit") == [(0, 0), (1, 1), (2, 1)]
    # Below the least size for revisits, both rows have segments of their own.
    got = archive_pages(spark.createDataFrame(pages[:2], "page_id long, url string, html string"), least_bytes=1_000_000).collect()
    assert [(r.payload_bytes, r.payload_digest) for r in got] == [key(1, long)[1:]] * 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    versions = none.selectExpr("doc_id", "doc_id as key", "text", "text as edited", "doc_id as next_key")
    for result in (near_duplicate_groups(none), edit_report(versions, stored_lexicon(none)), personal_data_report(none), balanced_shards(none), remove_boilerplate(none)):
        assert result.count() == 0
