import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tests-"))
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tests-warehouse-"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    from topiclens import configure

    configure(s)
    yield s


@pytest.fixture(scope="session")
def base_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


@pytest.fixture(scope="session")
def log_pd(base_dir):
    """Distinct records of the log as pandas (bytes columns as bytes)."""
    t = pq.read_table(os.path.join(base_dir, "topic_log.parquet")).to_pandas()
    return t.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


@pytest.fixture(scope="session")
def commits_pd(base_dir):
    return pq.read_table(os.path.join(base_dir, "offset_commits.parquet")).to_pandas()


@pytest.fixture(scope="session")
def lines_pd(base_dir):
    return pq.read_table(os.path.join(base_dir, "line_drops.parquet")).to_pandas()
