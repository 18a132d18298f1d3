"""Document fingerprints from the terms inside a band of document frequency (I-Match).

Very common terms say nothing about a document and very rare ones change with
every edit. The terms between form the lexicon. A fingerprint holds one hash for
each of several random subsets of the lexicon: the hash of the sorted distinct
terms that the document has in that subset. An edit changes the subsets it
touches and leaves the others, so the share of equal hashes tells how alike two
documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.session import work_dir

SUBSETS = 24


def _terms(text: Column) -> Column:
    """Sorted hashes of the distinct words of a text."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, text_col: str = "text", least: float = 0.002, most: float = 0.1) -> DataFrame:
    """Hashes (``term``) of the terms that occur in a share of ``least`` to
    ``most`` of all documents.

    A document of ``d`` distinct terms adds at most ``d`` to all frequencies, so
    the lexicon has at most (mean distinct terms per document / ``least``)
    entries, however large the corpus is.
    """
    terms = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    total = docs.agg(F.count("*").alias("total"))
    return terms.join(F.broadcast(total), F.col("df").between(F.col("total") * least, F.col("total") * most)).select("term")


def _masks(size: Column) -> Column:
    """The bits that a term's hash must have clear to be in a subset, for even
    and odd subsets. Longer documents use thinner subsets, so that about one
    term stays. Even subsets use even widths and odd ones odd widths, so that
    documents of slightly different size still have half of them in common."""
    octave = F.floor(F.log2(F.greatest(size / 3, F.lit(1.0)))).cast("int")
    mask = lambda parity: F.pow(F.lit(2), octave + F.abs(octave % 2 - parity)).cast("long") - 1
    return F.array(mask(0), mask(1))


def _in_subset(term: Column, k: int) -> Column:
    return F.shiftrightunsigned(term, 2 * k).bitwiseAND(F.col("odd" if k % 2 else "even")) == 0


def _hashes(terms: Column) -> Column:
    """One hash per subset, NULL where the document has no term in it."""
    def one(k: int) -> Column:
        kept = F.filter(terms, lambda t: _in_subset(t, k))
        return F.when(F.size(kept) > 0, F.substring(F.lower(F.hex(F.xxhash64(kept))), -8, 8))

    return F.array(*[one(k) for k in range(SUBSETS)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either fingerprint has
    terms, 0 to 1. Equal fingerprints have 1."""
    x, y = F.split(a, "\\."), F.split(b, "\\.")
    pairs = F.zip_with(x, y, lambda p, q: F.when((p == "") & (q == ""), None).otherwise(F.coalesce(p == q, F.lit(False))))
    used = F.filter(pairs, lambda p: p.isNotNull())
    return F.when(a == b, 1.0).otherwise(
        F.coalesce(F.size(F.filter(used, lambda p: p)) / F.nullif(F.size(used), F.lit(0)), F.lit(0.0)))


def fingerprints(texts: DataFrame, terms: DataFrame, key: str = "key", text_col: str = "text") -> DataFrame:
    """``key, fingerprint`` for each distinct ``key`` of ``texts``.

    ``terms`` is a :func:`lexicon`. A text without any lexicon term in a subset
    is told by all its words, and one without words by its characters, so equal
    texts always have equal fingerprints and short texts do not all look alike.
    NULL counts as empty.
    """
    own = texts.select(key, F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("terms", _terms(F.col("text")))
    own = own.select(key, _masks(F.size("terms")).alias("masks"), "terms", F.lower(F.hex(F.xxhash64(
        F.when(F.size("terms") > 0, F.array_sort("terms")).otherwise(F.array(F.xxhash64("text")))))).alias("plain"))
    # Term 0 stands for the document itself and is always kept.
    rows = own.select(key, F.col("masks")[0].alias("even"), F.col("masks")[1].alias("odd"), "plain", F.explode(F.concat("terms", F.array(F.lit(0).cast("long")))).alias("term"))
    sampled = F.lit(False)
    for k in range(SUBSETS):
        sampled = sampled | _in_subset(F.col("term"), k)
    kept = rows.where((F.col("term") == 0) | sampled).join(
        F.broadcast(terms.unionByName(terms.sparkSession.range(1).select(F.col("id").alias("term")))), "term")
    found = kept.groupBy(key).agg(
        F.first("even").alias("even"), F.first("odd").alias("odd"), F.first("plain").alias("plain"),
        F.array_sort(F.collect_set(F.when(F.col("term") != 0, F.col("term")))).alias("terms"))
    hashes = found.withColumn("hashes", _hashes(F.col("terms")))
    joined = F.array_join("hashes", ".", "")
    return hashes.select(key, F.when(F.exists("hashes", lambda h: h.isNotNull()), joined).otherwise(F.col("plain")).alias("fingerprint"))


def stored_lexicon(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The :func:`lexicon` of ``docs``, written to the shared folder of the session and read back."""
    path = work_dir(docs.sparkSession, "lexicon")
    lexicon(docs, text_col).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def edit_report(versions: DataFrame, terms: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, to see how well
    fingerprints hold.

    ``versions`` has one row per document: ``doc_id``, a ``key`` that is its own,
    its ``text``, the ``edited`` text and ``next_key``, the key of another document
    to compare with. ``terms`` is a :func:`lexicon`. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the
    likeness of the document's fingerprint to that of its edited version
    (``near_edited``) and of the other document (``near_next``, 0 without one).

    NULL texts count as empty. Rows that repeat a key come back once.
    """
    spark = versions.sparkSession
    rows = versions.select("doc_id", "key", "next_key", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "edited")])
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    rows = rows.withColumn("facts", F.struct("doc_id", "next_key", "n_chars", "edited_sha256"))
    both = rows.select("facts", "key", F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), "text"), F.struct(F.lit(1).alias("copy"), F.col("edited").alias("text")))).alias("of"))
    both = both.select(F.struct("key", "of.copy", F.col("facts")).alias("key"), "of.text")
    path = work_dir(spark, "fingerprints")
    fingerprints(both, terms).select("key.key", "key.copy", "key.facts.*", "fingerprint").write.parquet(path)
    saved = spark.read.parquet(path)
    edited = saved.where("copy = 1").select("key", F.col("fingerprint").alias("edited_fingerprint"))
    following = saved.where("copy = 0").select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    return (saved.where("copy = 0").join(edited, "key").join(following, "next_key", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    F.coalesce(likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next")))
