"""Text files dropped for console-style ingest, one row per line.

The landing table has ``file_name, line_no, line`` (1-based line numbers,
the line without its line feed). A file delivered twice repeats its rows, so
each ``(file_name, line_no)`` is kept once. :func:`read_line_files` builds the
same table from a folder of text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_ID = ["file_name", "line_no"]
BOM = "\ufeff"  # byte-order mark


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def distinct_lines(drops: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, with ``text`` = the line without one
    trailing carriage return.

    Rows sharing a (file_name, line_no) are copies of one line, so in batch
    equal rows are removed with a hash aggregation; a stream keeps only the
    line identities in its state.
    """
    d = drops.dropDuplicates(LINE_ID) if drops.isStreaming else drops.distinct()
    return d.withColumn("text", strip_cr(F.col("line")))


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text file in ``folder`` as ``file_name, line_no, line``.

    Each file is read whole and split on line feeds, which is what gives the
    line numbers; a final line feed does not start an extra line.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    body = F.when(F.col("value").endswith("\n"),
                  F.substring("value", F.lit(1), F.length("value") - 1)).otherwise(F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("i", "line"))
    lines = lines.where(~((F.col("i") == 0) & (F.col("line") == "") & (F.length(body) == 0)))
    return lines.select("file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Records with a NULL key and the line as value."""
    return lines.select(*LINE_ID, F.lit(None).cast("string").alias("key"), F.col("text").alias("value"))


def split_keyed(lines: DataFrame, sep: str = ":", strict: bool = False) -> DataFrame:
    """Key = text before the first ``sep`` (a literal), value = text after it.

    A line without the separator gets a NULL key and the whole line as value,
    or, with ``strict``, fails the job.
    """
    t = F.col("text")
    at = F.locate(sep, t)
    key = F.when(at > 0, F.substring(t, F.lit(1), at - 1))
    value = F.when(at > 0, F.substring(t, at + len(sep), F.length(t))).otherwise(t)
    if strict:
        key = F.when(at > 0, key).otherwise(
            F.raise_error(F.concat(F.lit("line without separator: "), F.col("file_name"), F.lit(":"),
                                   F.col("line_no").cast("string"))).cast("string"))
    return lines.select(*LINE_ID, key.alias("key"), value.alias("value"))


def keyed_line_rejects(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Lines without the separator, with a flag for empty lines."""
    bad = lines.where(F.locate(sep, F.col("text")) == 0)
    return bad.select(*LINE_ID, F.col("text").alias("line"), (F.col("text") == "").alias("empty"))


def line_file_stats(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Per file: lines, last line number, empty lines, lines without the
    separator, lines ending in CR, and a byte-order mark on line 1."""
    t = F.col("text")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.count_if(t == "").alias("empty_lines"),
        F.count_if(F.locate(sep, t) == 0).alias("unkeyed_lines"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))), F.lit(False)).alias("bom"),
    )
