"""Near-duplicate documents by word shingles, without missing a pair.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Comparing all pairs is out of the question, so candidates pass
filters under several global orders of the shingles, each of which is certain
to keep every linking pair:

1. *Hash order.* If two sets are similar enough, their smallest shingle hashes
   must have several in common. A document too few of whose smallest shingles
   occur in any other document has no link and leaves here.
2. *Hash order over whole sets.* The same count over all shingles of what is
   left. Documents with equal sets go together first, and only one text of them
   is read on.
3. *Rarest first.* Linking documents share a shingle among their few rarest
   ones. Documents that do are candidates.

Candidates are verified on their full sets. Inside a group of many near copies
each document is first compared with the most central document of every shingle
they share; only documents which that leaves outside the group are compared
with the others. So the work follows the number of documents, not of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.components import connected_components
from topiclens.llm.join_filters import early_join_filters
from topiclens.llm.word_hashes import runs, shingle_sets, utf8_bytes
from topiclens.session import work_dir

_DOCUMENT, _SHINGLE, _COMMON = 0, 1, 2


def _prefix(n, percent: int):
    """How many leading shingles of ``n``, in any order, must hold one that a
    linked document has too."""
    return (n * (100 - percent)) // 100 + 1


def _sample(n, percent: int):
    """How many of the smallest hashes the first filter looks at."""
    p = _prefix(n, percent)
    return np.minimum(n, p + p // 2 + 1)


def _least_common(n: Column, percent: int) -> Column:
    """How many of the sampled shingles of a document of ``n`` must occur elsewhere."""
    smallest = F.floor((n * percent + 99) / 100)
    p = F.floor(smallest * (100 - percent) / 100) + 1
    return F.least(smallest, p + F.floor(p / 2) + 1) - p + 1


# Sets of so many bytes of text are held at a time; a longer text comes alone.
_TEXT_BYTES = 4 << 20


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches, whose second column holds texts, into parts of bounded size."""
    for batch in batches:
        for i, j in runs(utf8_bytes(batch.column(1))[1], _TEXT_BYTES):
            yield batch.slice(i, j - i)


_COLUMNS = ["kind", "shingle", "doc", "n", "common", "high", "low"]
_ROWS = "kind byte, shingle long, doc long, n int, common int, high long, low long"
_COUNTS = "doc long, n int, common int, high long, low long"


def _rows(kind: int, shingle: np.ndarray, *values) -> pa.RecordBatch:
    """Rows of one kind; columns that are not given are 0."""
    size = len(shingle)
    types = (np.int64, np.int32, np.int32, np.int64, np.int64)
    rest = [np.array(np.broadcast_to(x, size), t) for x, t in zip([*values, 0, 0, 0, 0, 0], types)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(size, kind, np.int8)), pa.array(shingle.view(np.int64)), *map(pa.array, rest)],
                                      names=_COLUMNS)


def _digest(shingles: np.ndarray) -> np.ndarray:
    """Two numbers from 0 up that only equal sets share."""
    return (np.frombuffer(md5(shingles.tobytes()).digest(), np.uint64) >> np.uint64(1)).astype(np.int64)


def _spread(docs: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], digests: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows to find out which shingles occur in more than one document.

    A shingle that several documents of this batch hold is settled here, and
    only one row tells the other batches about it. So a shingle in a third of
    all documents costs a row per batch, not per document.
    """
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), counts)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    same = shingles[1:] == shingles[:-1]
    after, before = np.append(same, False), np.insert(same, 0, False) if len(shingles) else same
    repeated = after | before if len(shingles) else np.zeros(0, bool)
    common = np.bincount(owner[repeated], minlength=len(sets))
    # The document rows are spread by their id.
    yield _rows(_DOCUMENT, docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), docs, sizes, common, digests[:, 0], digests[:, 1])
    yield _rows(_SHINGLE, shingles[~repeated], docs[owner[~repeated]])
    first = repeated & ~before if len(shingles) else repeated
    yield _rows(_COMMON, shingles[first])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per document, its shingles that another row has too. The rows come
    sorted by shingle; the last row of a batch waits for the next batch."""
    held = None  # shingle, document, kind, whether it is known to be common

    def counted(docs: np.ndarray) -> pa.RecordBatch:
        ids, n = np.unique(docs, return_counts=True)
        return _rows(_SHINGLE, ids, ids, 0, n).select(_COLUMNS[2:])

    for batch in batches:
        kind, shingle, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        own = kind == _DOCUMENT
        yield batch.filter(pa.array(own)).select(_COLUMNS[2:])
        shingle, doc, kind = shingle[~own], doc[~own], kind[~own]
        if not len(shingle):
            continue
        known = np.zeros(len(shingle), bool)
        if held:
            shingle, doc, kind, known = (np.insert(x, 0, h) for x, h in zip((shingle, doc, kind, known), held))
        same = shingle[1:] == shingle[:-1]
        known[1:] |= same
        known[:-1] |= same
        held = shingle[-1], doc[-1], kind[-1], known[-1]
        yield counted(doc[:-1][known[:-1] & (kind[:-1] == _SHINGLE)])
    if held and held[3] and held[2] == _SHINGLE:
        yield counted(np.array([held[1]], np.int64))


def _common_counts(rows: DataFrame) -> DataFrame:
    """Set size, number of common shingles and digest of every document, from the
    rows of :func:`_spread`."""
    return (rows.repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(_settle, _COUNTS)
            .groupBy("doc").agg(F.max("n").alias("n"), F.sum("common").alias("common"), F.max("high").alias("high"), F.max("low").alias("low")))


def _batch_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Documents, set sizes and sets of a batch of ``doc, shingles`` rows."""
    sets = [np.frombuffer(b, np.uint64) for b in batch.column(1).to_pylist()]
    return batch.column(0).to_numpy(), np.fromiter(map(len, sets), np.int64, len(sets)), sets


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold (last column)."""
    for batch in batches:
        a, b, left, right, percent = batch.columns
        keep = np.zeros(len(batch), bool)
        for i, (x, y, p) in enumerate(zip(left, right, percent.to_pylist())):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            joint = np.concatenate([x, y])
            joint.sort(kind="stable")
            common = int((joint[1:] == joint[:-1]).sum())
            keep[i] = 100 * common >= p * (len(joint) - common)
        yield pa.RecordBatch.from_arrays([a.filter(pa.array(keep)), b.filter(pa.array(keep))], names=["a", "b"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", F.lit(percent).alias("percent"))
            .mapInArrow(_overlaps, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose ``words``-word shingle sets have a Jaccard
    similarity of ``percent`` per cent or more.

    Returns one row per document: the id, ``n_shingles`` (set size),
    ``component_id`` (the smallest id reachable over links, itself included).

    Words are runs of non-blank characters, A-Z counting as a-z. A document of
    fewer words has them all as its one shingle; without words, or with a NULL
    text, it has none and links with nothing. Rows that repeat an id count as
    one document, that of the largest set; rows without an id are left out. The
    result does not depend on the order of rows, and ties cannot arise.
    """
    spark = docs.sparkSession

    def save(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, f"near-duplicates-{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")

    def shingles_of(part: Callable) -> Callable:
        """Rows of :func:`_spread` for the shingles that ``part`` leaves of each set."""
        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                sizes, sets, digests = [], [], []
                for s in shingle_sets(batch.column(1), words):
                    sizes.append(len(s))
                    sets.append(part(s))
                    digests.append(_digest(s))
                yield from _spread(batch.column(0).to_numpy(), np.array(sizes, np.int64), sets,
                                   np.array(digests, np.int64).reshape(-1, 2))
        return spread

    smallest = shingles_of(lambda s: s[:_sample(len(s), percent)].copy())
    counts = save(_common_counts(texts.mapInArrow(smallest, _ROWS)), "counts")

    # What may have a link; equal sets are one node from here on.
    open_docs = counts.where((F.col("n") > 0) & (F.col("common") >= _least_common(F.col("n"), percent)))
    equal = open_docs.groupBy("high", "low").agg(F.min("doc").alias("node"))
    members = save(open_docs.select("doc", "high", "low").join(equal, ["high", "low"]).select("doc", "node"), "members")
    with early_join_filters(spark):
        nodes = save(texts.join(members.where("doc = node").select("doc"), "doc", "left_semi").distinct(), "nodes")

    shared = save(_common_counts(nodes.mapInArrow(shingles_of(lambda s: s), _ROWS)).select("doc", "n", "common"), "shared")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            # Of the texts of a repeated id, the largest set counts.
            largest = pa.array(np.fromiter(map(len, sets), np.int64, len(sets)) == batch.column(2).to_numpy())
            found = [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), batch.column(2), batch.column(3)]
            yield pa.RecordBatch.from_arrays(found, names=["doc", "shingles", "n", "common"]).filter(largest)

    with early_join_filters(spark):
        closer = save(nodes.join(shared.where(F.col("common") * 100 >= F.col("n") * percent), "doc").select("doc", "text", "n", "common")
                      .mapInArrow(full, "doc long, shingles binary, n int, common long"), "closer")

    # Rarest first: every node goes to the buckets of its few rarest shingles.
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, sizes, own = _batch_sets(batch)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64)), pa.array(np.repeat(docs_, sizes))],
                                             names=["shingle", "doc"])

    pairs = closer.select("doc", "shingles").mapInArrow(postings, "shingle long, doc long")
    frequent = pairs.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    size = closer.select("doc", "n", "common")
    rank = Window.partitionBy("doc").orderBy("df", "shingle")
    buckets = save(pairs.join(frequent, "shingle").join(size, "doc")
                   .withColumn("place", F.row_number().over(rank) + F.col("n") - F.count("*").over(Window.partitionBy("doc")))
                   .where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100) + 1)
                   .select("shingle", "doc", "n", "common", "place"), "buckets")

    # Most central first: the document with the fewest shingles of its own.
    central = buckets.groupBy("shingle").agg(F.min(F.struct((F.col("n") - F.col("common")).alias("own"), "doc")).alias("lead"))
    central = central.select("shingle", F.col("lead.doc").alias("lead"))
    first = buckets.join(central, "shingle").where("doc <> lead").select(F.col("lead").alias("a"), F.col("doc").alias("b")).distinct()
    links = save(_verified(first, closer, percent), "links")
    groups = save(connected_components(links), "groups")

    # What its lead leaves outside meets the whole bucket, unless sizes rule a pair out.
    named = (buckets.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
             .withColumn("component", F.coalesce("component", "doc")))
    of_lead = central.join(named.select("shingle", F.col("doc").alias("lead"), F.col("component").alias("main")), ["shingle", "lead"])
    named = named.join(of_lead.select("shingle", "main"), "shingle")
    rest = named.where("component <> main")
    x, y = rest.alias("x"), named.alias("y")
    # At the first shingle that two documents share, what follows must suffice.
    ahead = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    rest = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & (ahead * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())
    links = links.unionByName(_verified(rest, closer, percent))
    groups = connected_components(links)

    found = members.join(groups.withColumnRenamed("component", "near"), "node", "left").groupBy("doc").agg(
        F.min(F.coalesce("near", "node")).alias("component"))
    return counts.join(found, "doc", "left").select(
        F.col("doc").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates of another one: of each group that
    with the smallest id stays. Rows without an id stay, and rows that repeat an
    id stay or go together."""
    groups = near_duplicate_groups(docs, words, percent, id_col, text_col)
    path = work_dir(docs.sparkSession, "near-duplicates-dropped")
    groups.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_dropped")).write.parquet(path)
    dropped = docs.sparkSession.read.parquet(path)
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
