"""The physical plans keep the shape the jobs are designed for."""

import re

from topiclens.plans import envelopes, records, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return len(re.findall(r"Exchange hashpartitioning", plan))


PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow")


def test_word_count_has_two_shuffles_and_no_python(spark, base_dir):
    p = _plan(words.word_count(spark, base_dir))
    assert _exchanges(p) == 2
    assert not any(x in p for x in PYTHON)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,lines.raw)]" in p
    assert "SortAggregate" not in p


def test_envelope_lines_shuffle_once_and_parse_once(spark, base_dir):
    p = _plan(envelopes.envelope_body_lines(spark, base_dir))
    assert _exchanges(p) == 1
    assert not any(x in p for x in PYTHON)
    generate = [line for line in p.splitlines() if "Generate inline" in line]
    assert len(generate) == 1 and generate[0].count("parseJson") == 1
    assert p.count("parseJson") == 1


def test_status_reports_shuffle_no_payloads(spark, base_dir):
    for report in (envelopes.envelope_status, envelopes.envelope_status_summary, envelopes.envelope_batch_size_check):
        shuffles = [line for line in _plan(report(spark, base_dir)).splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any(name in line for line in shuffles for name in ("value#", "text#", "doc#"))


def test_scan_reads_only_needed_columns(spark, base_dir):
    p = _plan(records.partition_offset_stats(spark, base_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "headers" not in schema and "timestamp_type" not in schema


def test_offset_windows_never_span_a_whole_partition(spark, base_dir):
    """Row-level windows partition by the offset block too; windows that
    partition by (topic, partition) alone only run over block summaries."""
    from topiclens.plans import consumers

    seen = 0
    for df in (records.offset_gaps(spark, base_dir), records.late_records(spark, base_dir),
               consumers.position_rewinds(spark, base_dir)):
        for line in _plan(df).splitlines():
            m = re.search(r"Window \[.*\], \[([^\]]*)\], \[([^\]]*)\]\s*$", line)
            if m:
                seen += 1
                part, order = m.groups()
                assert "_blk" in part or order.startswith("_blk"), line
    assert seen >= 6


def test_log_bucketed_by_identity_needs_no_copy_shuffle(spark, base_dir):
    from pyspark.sql import functions as F

    from topiclens.operators import words as W
    from topiclens.sources import record_log as R

    name = "topic_log_by_identity"
    spark.read.parquet(f"{base_dir}/topic_log.parquet").write.bucketBy(
        8, "topic", "partition", "offset").saveAsTable(name)
    try:
        recs = R.distinct_records(spark.table(name).where(F.col("topic") == "lines.raw")
                                  .select("topic", "partition", "offset", "value"))
        assert _exchanges(_plan(recs)) == 0
        counts = W.word_count(W.tokenize(recs, keep=[]))
        assert _exchanges(_plan(counts)) == 1
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, words.word_count(spark, base_dir).collect()))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
