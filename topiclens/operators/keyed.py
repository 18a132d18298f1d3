"""Generic keyed-record steps: map each value to many, and choose a new key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flat_map_values(records: DataFrame, fn: Callable[[Column], Column], value: str = "value",
                    pos: str | None = "pos") -> DataFrame:
    """Replace each record by one row per element of ``fn(value)``, keeping
    every other column (the key included).

    ``fn`` maps the value column to an array column and should be built from
    Spark functions so it stays in the JVM; a pandas UDF returning an array
    also works. With ``pos`` set, the element's position is kept too.
    """
    others = [c for c in records.columns if c != value]
    arr = fn(F.col(value))
    if pos:
        return records.select(*others, F.posexplode(arr).alias(pos, value))
    return records.select(*others, F.explode(arr).alias(value))


def rekey(records: DataFrame, key_fn: Callable[[DataFrame], Column] | Column, key: str = "key") -> DataFrame:
    """Replace the key by an expression of the record (a Column, or a function
    of the DataFrame returning one); a following ``groupBy(key)`` shuffles."""
    expr = key_fn(records) if callable(key_fn) else key_fn
    return records.withColumn(key, expr)
