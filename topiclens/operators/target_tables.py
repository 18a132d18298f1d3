"""Entries of envelopes in the tables that their headers name.

An envelope sent again, with equal key and value, is the same envelope and is
loaded once. The names in the headers are free text, so a table's folder is named
by a digest of them: names that differ only in case, or that no file system would
take, stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import envelopes as E
from topiclens.sources.tables import list_dirs, path_exists, write_once

TARGET = ["target_system", "table_name"]
NO_TARGET = "none"
_ENTRY = ["target_system", "table_name", "partition", "offset", "pos", "entry"]
_SCHEMA = "target_system string, table_name string, partition int, offset long, pos int, entry string, envelope binary, target string"


def envelope_digest(key: Column, value: Column) -> Column:
    """32 bytes that only equal pairs of key and value share; NULL equals NULL."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string").cast("binary"), F.lit(":").cast("binary"), c), F.lit("-").cast("binary"))
    return F.unhex(F.sha2(F.concat(part(key), part(value)), 256))


def first_sends(records: DataFrame) -> DataFrame:
    """Of records with equal key and value the earliest one (then that with the
    least partition and offset), with their digest as ``envelope``. Copies of a
    record need not be removed before; one shuffle drops them too."""
    place = F.struct("timestamp", "partition", "offset")
    rows = records.withColumn("envelope", envelope_digest(F.col("key"), F.col("value")))
    first = rows.groupBy("envelope").agg(F.min_by(F.struct("topic", "partition", "offset", "key", "value"), place).alias("r"))
    return first.select("envelope", "r.*")


def target_folder(system: Column, table: Column) -> Column:
    """Name of the folder of a target table; entries without a target share one."""
    digest = F.sha2(F.concat(F.octet_length(system), F.lit(":"), system, table), 256)
    return F.coalesce(F.concat(F.lit("t"), digest), F.lit(NO_TARGET))


def target_entries(good: DataFrame) -> DataFrame:
    """One row per Body entry with the target its header names, NULL for a name
    that is missing or JSON null."""
    names = [F.try_variant_get("header", f"$.{name}", "string").alias(name) for name in TARGET]
    entries = E.body_rows(good.select("*", *names), keep=[*TARGET, "envelope"])
    return entries.select(*_ENTRY, "envelope", target_folder(F.col("target_system"), F.col("table_name")).alias("target"))


def load_targets(records: DataFrame, path: str) -> None:
    """Load what ``path`` does not hold yet.

    Each load is one folder, ``load=<number>``, which appears whole or not at all
    and has a sub-folder for each target table. One writer at a time.
    """
    spark = records.sparkSession
    new = first_sends(records)
    loads = [int(d.partition("=")[2]) for d in list_dirs(spark, path) if d.startswith("load=")]
    if loads:
        known = spark.read.schema(_SCHEMA).parquet(path).select("envelope").distinct()
        new = new.join(known, "envelope", "left_anti")
    entries = target_entries(E.good_envelopes(new, exact=True))
    if loads and entries.isEmpty():
        return
    # Large tables are written by many tasks, small ones by few.
    write_once(entries.hint("rebalance", "target"), f"{path}/load={max(loads, default=0) + 1}", partition_by=["target"])


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """All entries loaded so far, with those set aside for want of a target."""
    return spark.read.schema(_SCHEMA).parquet(path).select(*_ENTRY)


def read_target(spark: SparkSession, path: str, target_system: str, table_name: str) -> DataFrame:
    """One target table; only its own files are read."""
    folder = spark.range(1).select(target_folder(F.lit(target_system), F.lit(table_name))).first()[0]
    parts = [f"{path}/{load}/target={folder}" for load in list_dirs(spark, path) if load.startswith("load=")]
    parts = [p for p in parts if path_exists(spark, p)]
    names = [F.lit(target_system).alias("target_system"), F.lit(table_name).alias("table_name")]
    if not parts:
        return spark.createDataFrame([], _SCHEMA).select(*names, *_ENTRY[2:])
    return spark.read.parquet(*parts).select(*names, *_ENTRY[2:])
