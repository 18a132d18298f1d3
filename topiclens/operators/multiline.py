"""JSON documents that were printed over several lines of a text file.

A JSON string cannot hold a line feed, so the brackets of a line can be counted
without the lines around it. A document that starts on some line can only end
where the running depth first comes back to what it was before that line. That
leaves one possible end for each start, however long the file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.operators.envelopes import body_text, parse_envelopes
from topiclens.operators.ordered import max_before
from topiclens.sources.line_files import BOM
from topiclens.sources.tables import write_table

LINE_BLOCK = 1 << 16
SPAN = ["file_name", "first_line", "last_line"]


def _block(line: str):
    return F.floor(F.col(line) / LINE_BLOCK)


def bracket_spans(lines: DataFrame) -> DataFrame:
    """``file_name, first_line, last_line`` of everything that starts with a
    brace and may be one JSON object of two or more lines."""
    bare = F.replace(F.replace("text", F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    bare = F.regexp_replace(bare, '"[^"]*"', "")
    deeper = F.regexp_count(bare, F.lit(r"[{\[]")) - F.regexp_count(bare, F.lit(r"[}\]]"))
    # Lines that leave the depth as it is neither begin nor end such a span.
    rows = lines.select("file_name", "line_no", deeper.alias("deeper"), F.col("text").rlike(r"^[ \t]*\{").alias("opens"))
    rows = rows.where("deeper <> 0").withColumn("block", _block("line_no"))
    before = rows.groupBy("file_name", "block").agg(F.sum("deeper").alias("base"))
    before = before.withColumn("base", F.sum("base").over(Window.partitionBy("file_name").orderBy("block")) - F.col("base"))
    inside = F.sum("deeper").over(Window.partitionBy("file_name", "block").orderBy("line_no"))
    rows = rows.withColumn("inside", inside).join(before, ["file_name", "block"]).withColumn("depth", F.col("base") + F.col("inside"))
    ends = rows.where("deeper < 0").select("file_name", F.col("depth").alias("level"), "line_no", (-F.col("line_no")).alias("end"))
    starts = rows.where("deeper > 0 and opens").select("file_name", (F.col("depth") - F.col("deeper")).alias("level"), "line_no")
    # Read backwards, the nearest end comes last before its start.
    both = starts.unionByName(ends, allowMissingColumns=True).withColumn("back", -F.col("line_no"))
    both = max_before(both, ["file_name", "level"], ["back"], _block("back"), "end", "nearest")
    return both.where("end is null and nearest is not null").select(
        "file_name", F.col("line_no").alias("first_line"), (-F.col("nearest")).alias("last_line"))


def _last_span(rows: DataFrame, at: str) -> DataFrame:
    """Add ``in``: the last ``span`` that begins at or before each row's line."""
    rows = max_before(rows, ["file_name"], [at], _block(at), "span", "_earlier")
    return rows.withColumn("in", F.coalesce("span", "_earlier")).drop("_earlier", "span")


def multiline_envelopes(lines: DataFrame) -> DataFrame:
    """``file_name, first_line, last_line, value`` of each good envelope that
    takes up two or more lines; ``value`` is its unwrapped Body.

    ``lines`` has each ``file_name, line_no`` once, with its ``text``. Files are
    searched from the top: a span that is a JSON text hides what is inside it, in
    one that is not the search goes on. This takes one round for each level at
    which broken spans are nested, and a round reads each line once.
    """
    spark = lines.sparkSession
    first_text = F.when((F.col("line_no") == 1) & F.col("text").startswith(BOM), F.substring("text", 2, 2**31 - 1)).otherwise(F.col("text"))
    lines = write_table(spark, lines.select("file_name", "line_no", first_text.alias("text")), None, "lines")
    spans = write_table(spark, bracket_spans(lines), None, "spans")
    found = None
    while found is None or not spans.isEmpty():
        placed = max_before(spans, ["file_name"], ["first_line"], _block("first_line"), "last_line", "_reach")
        outer = F.coalesce(F.col("_reach") < F.col("first_line"), F.lit(True))
        placed = placed.withColumn("span", F.when(outer, F.struct("first_line", "last_line")))
        begins = placed.where("span is not null").select("file_name", F.col("first_line").alias("line_no"), "span")
        texts = _last_span(lines.join(begins, ["file_name", "line_no"], "left"), "line_no").where("line_no <= in.last_line")
        texts = texts.groupBy("file_name", "in").agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
        # A missing line breaks a document.
        whole = F.size("lines") == F.col("in.last_line") - F.col("in.first_line") + 1
        texts = texts.select("file_name", "in.*", F.when(whole, F.array_join("lines.text", "\n")).otherwise("").cast("binary").alias("value"))
        parsed = parse_envelopes(texts, exact=True).withColumn("body", F.try_variant_get("doc", "$.Body", "array<variant>"))
        checked = write_table(spark, parsed.select(*SPAN, "status", F.when(F.col("status") == "ok", body_text()).alias("value")), None, "documents")
        good = checked.where("status = 'ok'").select(*SPAN, "value")
        found = good if found is None else found.unionByName(good)
        inner = _last_span(placed, "first_line").where("first_line <> in.first_line")
        hides = checked.where("status <> 'malformed'").select("file_name", F.struct("first_line", "last_line").alias("in"))
        hidden = inner.where("first_line <= in.last_line").join(hides, ["file_name", "in"], "left_semi")
        spans = write_table(spark, inner.select(SPAN).join(hidden.select(SPAN), SPAN, "left_anti"), None, "spans")
    return found
