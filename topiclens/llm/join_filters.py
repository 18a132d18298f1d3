"""Drop rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


@contextmanager
def early_join_filters(spark: SparkSession) -> Iterator[None]:
    """While this holds, Spark may build a Bloom filter of the smaller side's
    keys for any join, not only for very large scans. Texts without a partner
    then stay out of the shuffle. Results do not change."""
    before = {k: spark.conf.get(k) for k in _SETTINGS}
    for k, v in _SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
