"""Deal documents out to shards of equal size on a ring of hashes.

Every shard owns many points (virtual nodes) of a ring. A document belongs to
the next point clockwise from the hash of its text, so equal texts meet. No
shard takes more than its share of bytes plus a small slack: what would overfill
it goes on clockwise to the next shard that has room. That keeps the sizes equal
and moves few documents when the corpus or the number of shards changes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.session import work_dir

# Places of the ring, whatever the number of shards: if it changed with them, nearly
# every document would move.
PLACES = 4096
SALTS = 8  # cells per ring position, so that a very common text fills several


def _owners(shards: int, points: int, places: int) -> list[int]:
    """The shard that each place of the ring belongs to."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            at.setdefault(int.from_bytes(digest[:8], "big") % places, shard)
    owner, owners = at[min(at)], [0] * places
    for place in range(places - 1, -1, -1):
        owner = at.get(place, owner)
        owners[place] = owner
    return owners


def plan(loads: dict[tuple[int, int], int], shards: int, points: int, places: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Give the load of every cell ``(place, salt)`` to shards.

    Returns ``place, salt, low, high, shard``: what lies from ``low`` up to
    ``high`` of the running size inside the cell goes to that shard.
    """
    owners = _owners(shards, points, places)
    room = [int(sum(loads.values()) * (1 + slack) / shards) + 1] * shards
    pieces, over = [], []
    for (place, salt), size in sorted(loads.items()):
        own = min(size, room[owners[place]])
        room[owners[place]] -= own
        if own:
            pieces.append((place, salt, 0, own, owners[place]))
        if own < size:
            over.append((place, salt, own, size))
    for place, salt, low, size in over:
        step = place
        while low < size:
            step = (step + 1) % places
            shard = owners[step]
            if taken := min(size - low, room[shard]):
                room[shard] -= taken
                pieces.append((place, salt, low, low + taken, shard))
                low += taken
    return pieces


def balanced_shards(docs: DataFrame, shards: int = 16, points: int = 64, slack: float = 0.0001,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to a shard, and to a gapless position inside it.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` ("bytes": the shards' sizes are near equal), ``shard``, ``slot`` and
    ``grown_shard`` (NULL, as one shard more may move a document elsewhere).

    A NULL text counts as empty. Rows that repeat are separate rows with slots
    of their own. Only the loads of the ring's cells, whose number is fixed,
    reach the Spark driver; documents are cut to shards by running sizes within
    a cell.
    """
    spark = docs.sparkSession
    if shards * points > PLACES:
        raise ValueError(f"{shards} shards with {points} points each do not fit a ring of {PLACES} places")
    places = PLACES
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(places)).cast("int").alias("place"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("salt")), F.lit(SALTS)).cast("int").alias("salt"))
    cell = ["place", "salt"]
    loads = {(r[0], r[1]): r[2] for r in rows.groupBy(*cell).agg(F.sum("size")).toLocalIterator()}
    pieces = spark.createDataFrame(plan(loads, shards, points, places, slack), "place int, salt int, low long, high long, shard int")

    order = Window.partitionBy(*cell).orderBy("id", "text_crc32", "size")
    before = rows.withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    dealt = before.join(F.broadcast(pieces), cell).where("before >= low and before < high").drop("low", "high")
    dealt = dealt.withColumn("nth", F.row_number().over(Window.partitionBy(*cell, "shard").orderBy("before")))
    path = work_dir(spark, "shards")
    dealt.write.parquet(path)
    dealt = spark.read.parquet(path)

    # Positions go on from cell to cell; there are at most as many rows as pieces.
    counts = dealt.groupBy("shard", *cell).agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", *cell, F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    return dealt.join(F.broadcast(starts), ["shard", *cell]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("nth") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
