"""Streaming jobs read a table that is stored as a folder of files like one in a single file."""

import os
from collections import Counter

import pytest

from topiclens.plans import jobs

JOBS = [
    "broker_publish_job",
    "entity_state_upsert_job",
    "dropped_envelopes_job",
    "envelope_lines_topic_scan",
    "envelope_unwrap_job",
    "envelope_takeover_job",
    "fan_out_job",
    "keyed_line_ingest_job",
    "line_ingest_job",
    "running_count",
    "count_takeover_stream",
    "word_count_job",
]


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name in ("topic_log", "line_drops", "offset_commits"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_from_folders(spark, small_dir, folders, name):
    job = getattr(jobs, name)
    want = Counter(map(repr, job(spark, small_dir).collect()))
    assert want and Counter(map(repr, job(spark, folders).collect())) == want
