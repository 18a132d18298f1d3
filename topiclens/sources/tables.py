"""Parquet tables written by the jobs: plain result tables, and small
state tables that are replaced by whole versions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def complete_runs(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``run=N`` folders of ``folder`` that were written whole."""
    found = [name.partition("=")[2] for name in list_dirs(spark, folder) if name.startswith("run=")]
    return sorted(int(n) for n in found if path_exists(spark, f"{folder}/run={n}/_SUCCESS"))


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to the folder ``path`` unless an earlier attempt did so.

    The files are written to a hidden folder beside it, which then takes its
    name, so readers see all rows or none. Files without a success marker, left
    by a writer that died while committing, are hidden in the same way. Rows
    are computed in any case: a streaming query needs that to bring its state
    up to date.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    fs, target = _fs(spark, path)
    hidden = lambda kind: f"{parent}/_{kind}-{uuid.uuid4().hex[:12]}-{name.replace('=', '-')}"
    written = hidden("written")
    df.write.partitionBy(*partition_by or []).parquet(written)
    if fs.exists(target) and not fs.rename(target, _fs(spark, hidden("unfinished"))[1]):
        raise OSError(f"cannot set aside the unfinished folder {path}")
    if not fs.rename(_fs(spark, written)[1], target):
        raise OSError(f"cannot give {written} its name {path}")


def small_appends(spark: SparkSession, folder: str) -> Callable[[pa.Table], None]:
    """A function that adds a few rows to the Parquet table ``folder`` as one more
    file. It takes milliseconds, as no Spark job runs. Readers see all of the rows
    or none."""
    fs, root = _fs(spark, folder)
    # Looking up the class takes longer than writing a file.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def append(rows: pa.Table) -> None:
        data = pa.BufferOutputStream()
        pq.write_table(rows, data)
        name = f"part-{uuid.uuid4().hex}.parquet"
        hidden = path(root, f"_{name}")
        out = fs.create(hidden)
        try:
            out.write(data.getvalue().to_pybytes())
        finally:
            out.close()
        if not fs.rename(hidden, path(root, name)):
            raise OSError(f"cannot add {name} to {folder}")

    return append


def write_table(spark: SparkSession, df: DataFrame, out: str | None, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table read back.

    ``out`` must not exist yet (nothing is overwritten); without it a fresh
    folder under the checkpoint root is used. Reading the written table back
    also cuts the lineage of what follows.
    """
    path = out or work_dir(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # An empty table with partitions has no file that tells its columns.
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    return reader.parquet(path)


class VersionedTable:
    """A keyed state table kept as a base version plus small delta versions.

    Layout: ``base=000001``, ``delta=000002``, ``delta=000003``, ... Each
    merge writes only the merged rows (one winner per key) as a new delta, so
    its cost follows the size of the update, not of the table. Reading folds
    the latest base and the deltas after it, keeping per key the row with the
    greatest ``order``; after ``compact_every`` deltas the fold is written as
    a new base. A version is visible once Spark's ``_SUCCESS`` marker is
    written, so a failed write never hides committed state, and re-applying
    rows already merged changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, name: str = "state",
                 key: str | None = None, order: list[str] | None = None, compact_every: int = 8):
        self.spark = spark
        self.path = path or work_dir(spark, name)
        self.key = key
        self.order = order
        self.compact_every = compact_every
        # Versions written by this object; only these are ever removed.
        self._written: list[tuple[int, str]] = []

    def _committed(self) -> list[tuple[int, str]]:
        out = []
        for d in list_dirs(self.spark, self.path):
            kind, _, num = d.partition("=")
            if kind in ("base", "delta") and path_exists(self.spark, f"{self.path}/{d}/_SUCCESS"):
                out.append((int(num), d))
        return sorted(out)

    def _live(self) -> list[str]:
        """The latest base and every delta after it."""
        versions = self._committed()
        bases = [n for n, d in versions if d.startswith("base=")]
        start = bases[-1] if bases else 0
        return [f"{self.path}/{d}" for n, d in versions if n >= start]

    def _fold(self, rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c != self.key]
        win = rows.groupBy(self.key).agg(F.max_by(F.struct(*cols), F.struct(*self.order)).alias("_w"))
        return win.select(self.key, *[F.col("_w")[c].alias(c) for c in cols])

    def read(self) -> DataFrame | None:
        live = self._live()
        if not live:
            return None
        rows = self.spark.read.parquet(*live)
        return rows if len(live) == 1 else self._fold(rows)

    def _write(self, df: DataFrame, kind: str) -> str:
        # Number past every folder, committed or not: a write that died
        # half-way leaves its folder behind, and it is never reused.
        nums = [int(d.partition("=")[2]) for d in list_dirs(self.spark, self.path)
                if d.partition("=")[0] in ("base", "delta") and d.partition("=")[2].isdigit()]
        nxt = max(nums) + 1 if nums else 1
        path = f"{self.path}/{kind}={nxt:06d}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append((nxt, path))
        return path

    def _drop_superseded(self) -> None:
        """Remove versions this object wrote that two newer bases supersede.

        The latest base and the one before it (with its deltas) stay, so a
        reader that listed the folder just before a compaction still finds
        its files; versions written by anyone else are never touched.
        """
        bases = [n for n, d in self._committed() if d.startswith("base=")]
        if len(bases) < 2:
            return
        keep_from = bases[-2]
        fs, _ = _fs(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        for n, path in [w for w in self._written if w[0] < keep_from]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
        self._written = [w for w in self._written if w[0] >= keep_from]

    def merge_latest(self, updates: DataFrame, key: str, order: list[str]) -> str:
        """Upsert: per ``key`` the row with the greatest ``order`` wins among
        the stored rows and ``updates`` (same columns)."""
        self.key, self.order = key, order
        live = self._live()
        path = self._write(self._fold(updates), "base" if not live else "delta")
        if len(live) >= self.compact_every:
            path = self._write(self.read(), "base")
            self._drop_superseded()
        return path
