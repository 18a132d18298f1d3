"""Ingest of dropped text files (landed as a table of lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators.multiline import multiline_envelopes
from topiclens.session import configure, work_dir
from topiclens.sources import line_files as L
from topiclens.sources.record_log import read_table
from topiclens.sources.tables import complete_runs, write_once, write_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return L.distinct_lines(read_table(spark, base_dir, "line_drops"))


def ingest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dropped line once, as a record with a NULL key."""
    return L.ingest_lines(_lines(spark, base_dir))


def ingest_keyed_lines(spark: SparkSession, base_dir: str, sep: str = ":", strict: bool = False) -> DataFrame:
    """Each dropped line once, split into key and value at the first ``sep``."""
    return L.split_keyed(_lines(spark, base_dir), sep, strict)


def keyed_line_rejects(spark: SparkSession, base_dir: str, sep: str = ":", out: str | None = None) -> DataFrame:
    """Dropped lines without the separator, written to a rejects table."""
    return write_table(spark, L.keyed_line_rejects(_lines(spark, base_dir), sep), out, "keyed-line-rejects")


def line_file_stats(spark: SparkSession, base_dir: str, sep: str = ":") -> DataFrame:
    """Per dropped file: lines, empty and unkeyed lines, CRLF endings and byte-order mark."""
    return L.line_file_stats(_lines(spark, base_dir), sep)


def multiline_envelopes_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Publish the envelopes that dropped files hold printed over several lines,
    which an ingest line by line breaks up.

    ``out`` is the job's folder: ``files/run=N`` names the files that a run takes
    up, ``messages/run=N`` holds its messages, without keys. A later call with the
    same ``out`` takes up only files with new names, after finishing a run that
    died. Drop files whole: lines added to a file later are not looked at.
    """
    root = out or work_dir(spark, "multiline-envelopes")
    lines = _lines(spark, base_dir).select(*L.LINE_ID, "text")
    taken = complete_runs(spark, f"{root}/files")
    new = lines.select("file_name").distinct()
    if taken:
        new = new.join(spark.read.parquet(*[f"{root}/files/run={n}" for n in taken]), "file_name", "left_anti")
    if not taken or not new.isEmpty():
        write_once(new, f"{root}/files/run={max(taken, default=0) + 1}")
    for run in sorted(set(complete_runs(spark, f"{root}/files")) - set(complete_runs(spark, f"{root}/messages"))):
        found = multiline_envelopes(lines.join(spark.read.parquet(f"{root}/files/run={run}"), "file_name", "left_semi"))
        write_once(found.selectExpr("file_name", "first_line", "last_line", "cast(null as string) as key", "value"), f"{root}/messages/run={run}")
    return spark.read.parquet(f"{root}/messages").select("file_name", "first_line", "last_line", "value")
