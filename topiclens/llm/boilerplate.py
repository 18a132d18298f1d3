"""Remove lines that many sites share, such as notices, menus and licence lines.

Each line hash gets a HyperLogLog sketch of the sites it occurs on; sketches
merge by aggregation, so a line on every page of the web costs no more than a
rare one. Where the estimate is too near the threshold to trust, the distinct
sites are counted exactly.

Lines of an article that many sites copied are as widespread as a notice, but
they keep their neighbours. A notice stands next to other text on every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.session import work_dir

SKETCH_BITS = 8
# More than three standard errors of a sketch of this size.
DOUBT = 0.2
# Share of a notice's occurrences that have a neighbour of their own. Copies of an
# article with edited lines have some too, but fewer.
OWN_NEIGHBOURS = 0.25


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, sites: int, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """Hashes (``line``) of the non-blank lines that occur on at least ``sites``
    distinct sites. White space around a line does not count; rows without a
    site count as one site."""
    lines = docs.select(F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
    lines = lines.where(F.trim("line") != "").select("site", _line_hash(F.col("line")).alias("line"))
    spread = lines.groupBy("line").agg(F.count("*").alias("times"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
    path = work_dir(docs.sparkSession, "line-spread")
    # A line that occurs less often than that cannot be on so many sites.
    (spread.where(F.col("times") >= sites).select("line", F.hll_sketch_estimate("sketch").alias("estimate"))
     .where(F.col("estimate") >= sites * (1 - DOUBT)).write.parquet(path))
    spread = docs.sparkSession.read.parquet(path)
    near = F.col("estimate") <= sites * (1 + DOUBT)
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("*").alias("exact")).where(F.col("exact") >= sites).select("line"))
    return spread.where(~near).select("line").unionByName(exact)


def notices(docs: DataFrame, common: DataFrame, contexts: int, text_col: str = "text") -> DataFrame:
    """Those lines of ``common`` that stand in many contexts: before or after
    them come at least ``contexts`` different lines that are not common, and
    these are not few for the number of times the line occurs."""
    hashes = F.transform(F.filter(F.split(text_col, "\n"), lambda line: F.trim(line) != ""), _line_hash)
    beside = F.transform("lines", lambda line, i: F.struct(
        line.alias("line"), F.when(i > 0, F.get("lines", i - 1)).alias("before"), F.get("lines", i + 1).alias("after")))
    placed = docs.select(hashes.alias("lines")).select(F.inline(beside)).join(common, "line", "left_semi")
    # Each kind of neighbour once, with how often it occurs; NULL is the edge of a text.
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("next")), F.struct(F.lit(1).alias("side"), F.col("after").alias("next"))))
    pairs = placed.select("line", sides.alias("at")).groupBy("line", "at.side", "at.next").agg(F.count("*").alias("times"))
    pairs = pairs.join(common.select(F.col("line").alias("next"), F.lit(True).alias("shared")), "next", "left")
    own = F.count(F.when(F.col("next").isNotNull() & F.col("shared").isNull(), 1))
    return (pairs.groupBy("line", "side").agg(own.alias("own"), F.sum("times").alias("times"))
            .where((F.col("own") >= contexts) & (F.col("own") >= OWN_NEIGHBOURS * F.col("times"))).select("line").distinct())


def shared_lines(docs: DataFrame, least_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Lines that documents of at least ``least_sites`` sites hold, to review what
    the removal of boilerplate may take out.

    Returns ``line`` (without blanks, tabs and carriage returns at its ends), the
    numbers of different ``sites`` and ``documents`` that hold it, and its
    ``occurrences``. Lines compare exactly; empty ones are left out. A NULL site
    is no site, but its documents count; a NULL text has no lines; rows that
    repeat an id and a site count as one document.
    """
    lines = docs.select(F.col(id_col).alias("doc"), F.col(site_col).alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).where("line <> ''")
    # Step by step, so that no task counts all documents of a very common line.
    by_document = lines.groupBy("line", "site", "doc").agg(F.count("*").alias("n"))
    by_site = by_document.groupBy("line", "site").agg(F.count("*").alias("documents"), F.sum("n").alias("occurrences"))
    found = by_site.groupBy("line").agg(F.count("site").alias("sites"), F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    return found.where(F.col("sites") >= least_sites)


def remove_boilerplate(docs: DataFrame, sites: int = 8, most: float = 0.5, id_col: str = "doc_id",
                       site_col: str = "source", text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """Take the lines found on at least ``sites`` sites out of every document.

    All columns come back, with ``text_col`` shortened and ``n_chars``, where
    there is one, brought up to date; ``removed_col`` names an optional column
    with the number of lines removed. Notices, which stand next to at least
    ``sites`` different lines, go whatever share of a document they make up. If
    the other widespread lines are more than the share ``most`` of what is left,
    the document is a copy of a widespread article; they stay, for a
    near-duplicate filter to judge. NULL texts stay NULL, and repeated rows each come back.
    """
    spark = docs.sparkSession
    path, notice_path = work_dir(spark, "widespread-lines"), work_dir(spark, "notices")
    widespread_lines(docs, sites, site_col, text_col).write.parquet(path)
    common = spark.read.parquet(path)
    notices(docs, common, sites, text_col).write.parquet(notice_path)
    common = common.join(spark.read.parquet(notice_path).withColumn("notice", F.lit(True)), "line", "left")
    lines = docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.transform(F.split(text_col, "\n"), _line_hash))).alias("line"))
    marked = lines.join(common, "line").groupBy("id").agg(
        F.collect_set("line").alias("marked"), F.collect_set(F.when(F.col("notice"), F.col("line"))).alias("notices"))

    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    both = whole.join(marked.withColumnRenamed("id", "marked_id"), F.col("id").eqNullSafe(F.col("marked_id")), "left")
    without = lambda gone: F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(gone, _line_hash(line)))
    both = both.withColumn("own", F.when(F.col("marked").isNotNull(), without("marked")))
    both = both.withColumn("rest", F.when(F.col("marked").isNotNull(), without("notices")))
    length = lambda lines: F.char_length(F.array_join(lines, "\n"))
    both = both.withColumn("kept", F.when(length("own") >= (1 - most) * length("rest"), F.col("own")).otherwise(F.col("rest")))
    both = both.withColumn("short", F.array_join("kept", "\n"))
    cut = F.col("kept").isNotNull()
    text = F.when(cut, F.col("short")).otherwise(F.col("text"))
    columns = []
    for name in docs.columns:
        old = F.col("row").getField(name)
        new = text if name == text_col else F.when(cut, F.char_length("short")).otherwise(old).cast(docs.schema[name].dataType) if name == "n_chars" else old
        columns.append(new.alias(name))
    if removed_col:
        columns.append(F.when(cut, F.size(F.split("text", "\n")) - F.size("kept")).otherwise(0).cast("long").alias(removed_col))
    return both.select(*columns)
