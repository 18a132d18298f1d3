"""Jobs that run again take up what is new, once."""

import shutil

from pyspark.sql import functions as F

from topiclens.plans import consumers, jobs
from topiclens.session import work_dir
from topiclens.streaming import jobs as streams


def test_line_ingest_takes_new_files_and_nothing_twice(spark, tmp_path):
    # Made-up lines for the test.
    drops, out = tmp_path / "drops", str(tmp_path / "topic")

    def arrive(name, lines):
        path = str(tmp_path / name)
        rows = [(name, i, x) for i, x in enumerate(lines, 1)]
        spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.parquet(path)
        drops.mkdir(exist_ok=True)
        part = next(p for p in (tmp_path / name).iterdir() if p.suffix == ".parquet")
        target = drops / name
        target.mkdir()
        shutil.copy(part, target / "line_drops.parquet")

    for job in (jobs.line_ingest_job, jobs.keyed_line_ingest_job):
        out = str(tmp_path / job.__name__)
        for i, total in ((1, 2), (2, 2), (3, 4)):
            if i != 2:
                arrive(f"{job.__name__}-{i}", ["a:1", "b:2"])
            got = job(spark, f"{drops}/{job.__name__}-*", out=out)
            assert got.count() == total


def test_audit_reads_what_comes_after_an_idle_run(spark, base_dir, tmp_path):
    log = spark.read.parquet(f"{base_dir}/topic_log.parquet").where("topic = 'messages.numbered'")
    middle = log.agg(F.percentile_approx("offset", 0.5)).first()[0]
    state = str(tmp_path / "state")

    def run(base, rows=None):
        if rows is not None:
            rows.write.mode("append").parquet(f"{base}/topic_log.parquet")
        return consumers.consumer_group_audit_job(spark, base, "made-up-group", "messages.numbered", state=state).count()

    base = str(tmp_path / "tables")
    spark.read.parquet(f"{base_dir}/offset_commits.parquet").write.parquet(f"{base}/offset_commits.parquet")
    early, late = log.where(F.col("offset") < middle), log.where(F.col("offset") >= middle)
    ids = ["topic", "partition", "offset"]
    assert run(base, early) == early.select(*ids).distinct().count()
    assert run(base) == 0
    assert run(base, late) == late.select(*ids).distinct().count()
    assert run(base) == 0


def test_changelog_offsets_are_unique_over_many_tasks(spark):
    out = work_dir(spark, "counts")
    write = streams.changelog_writer(out, "t", 3)
    for batch in range(2):
        write(spark.range(0, 5000, numPartitions=200).select(F.col("id").cast("string").alias("word"), F.col("id").alias("count")), batch)
    places = spark.read.parquet(out).groupBy("batch", "partition").agg(
        F.count("*").alias("n"), F.countDistinct("offset").alias("distinct"), (F.max("offset") - F.min("offset") + 1).alias("span"), F.min("offset").alias("first"))
    found = places.collect()
    assert len(found) == 6 and sum(r.n for r in found) == 10_000
    assert all(r.n == r.distinct == r.span and r.first == r.batch << 40 for r in found)
