"""A hash tree over the rows of a dataset, and proofs that a row belongs to it.

The rows of each group (say, a source) are the leaves of a tree, in the order of
their ids; the roots of the groups are the leaves of one more tree. Whoever knows
its root can check any row with the few digests beside the row's way up.

Proofs are made for many rows at once. Each partition of leaves works out which
nodes it cannot derive from its own leaves (neighbours share most of their way),
fetches only these, in one join for all partitions, derives the nodes above its
leaves once, and writes out the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.session import work_dir

ARITY = 3
# Levels built in one pass, from at most 3^6 nodes at a time.
_LEVELS = 6
_PARTITION_LEAVES = 2048
_TOP = -1  # number of the tree over the groups
_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, which no other row shares: each value goes in
    as its length in bytes, a colon and its text; NULL as a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, beside: F.sha2(F.concat(beside.left, below, beside.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside.left, beside.right)), ""), 256)


def _save(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, f"merkle-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(rows: DataFrame) -> DataFrame:
    """Give every row of ``grp, id, leaf`` the number of its tree (groups in
    order), its index in it and the tree's size, without a task per group."""
    order = ["grp", "id", "leaf"]
    # Finding the ranges reads all rows once more, better their digests than their texts.
    sorted_rows = _save(_save(rows, "digests").repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id()), "sorted")
    # Spark numbers the rows of partition p from p * 2^33 on.
    sorted_rows = sorted_rows.withColumn("part", F.shiftright("at", 33))
    # One row for each group and partition it reaches into.
    pieces = sorted_rows.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy("grp")
    pieces = (pieces.withColumn("size", F.sum("n").over(of_group))
              .withColumn("before", F.sum("n").over(of_group.orderBy("part")) - F.col("n"))
              .withColumn("place", F.when(F.col("before") == 0, F.row_number().over(Window.partitionBy("part", F.col("before") == 0).orderBy("first")))))
    # One row for each partition.
    begun = pieces.groupBy(F.col("part").alias("own")).agg(F.count("place").alias("begun"))
    begun = begun.select("own", (F.sum("begun").over(Window.orderBy("own")) - F.col("begun")).alias("earlier"))
    pieces = (pieces.join(begun, F.col("part") == F.col("own"))
              .withColumn("tree", F.max(F.col("earlier") + F.col("place") - 1).over(of_group))
              .select(F.col("grp").alias("own_grp"), F.col("part").alias("own_part"), "tree", "size", (F.col("before") - F.col("first")).alias("shift")))
    return (sorted_rows.join(pieces, (F.col("part") == F.col("own_part")) & F.col("grp").eqNullSafe(F.col("own_grp")))
            .select("row", "leaf", "tree", "size", (F.col("at") + F.col("shift")).alias("idx"),
                    F.floor(F.col("at") / _PARTITION_LEAVES).alias("part")))


def _above(nodes: Column) -> Column:
    """The digests over each run of ``ARITY`` digests."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, F.lit(ARITY)), ""), 256))


def _nodes_over(run: Column, level: int) -> Column:
    """The nodes on the ``_LEVELS`` levels over a run of digests of one ``block``,
    up to the top of its tree."""
    def width(k: Column) -> Column:
        """Number of nodes of the whole tree, k levels up."""
        return F.ceil(F.col("size") / F.pow(F.lit(ARITY), k))

    levels = F.aggregate(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), F.array(run), lambda found, k: F.when(
        width(k) > 1, F.concat(found, F.array(_above(F.element_at(found, -1))))).otherwise(found))
    return F.flatten(F.transform(F.slice(levels, 2, _LEVELS), lambda digests, k: F.transform(digests, lambda digest, i: F.struct(
        (level + k + 1).alias("level"), width(k + 1).alias("size"),
        (F.col("block") * F.pow(F.lit(ARITY), _LEVELS - 1 - k).cast("long") + i).alias("idx"), digest.alias("digest")))))


def _tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes over leaves of ``tree, size, idx, digest``, with their level.
    ``size`` is the number of nodes of a node's own level and tree."""
    nodes = below = leaves.select("tree", F.lit(0).alias("level"), "size", "idx", "digest")
    level = 0
    while not (below := below.where((F.col("level") == level) & (F.col("size") > 1))).isEmpty():
        runs = below.groupBy("tree", "size", F.floor(F.col("idx") / ARITY ** _LEVELS).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("idx", "digest"))).alias("run"))
        below = _save(runs.select("tree", F.explode(_nodes_over(F.col("run.digest"), level)).alias("node")).select("tree", "node.*"), "nodes")
        nodes, level = nodes.unionByName(below), level + _LEVELS
    return nodes


def _missing(own: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level of a tree, the nodes that proofs of the leaves ``own`` need
    and that cannot be derived from these leaves."""
    level = 0
    while size > 1:
        above = np.unique(own // ARITY)
        needed = (above[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(needed[needed < size], own, assume_unique=True)
        own, size, level = above, -(-size // ARITY), level + 1


def _trees(leaves: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """Number and size of each tree of a partition, and the places of its leaves."""
    trees, sizes = leaves["tree"].to_numpy(), leaves["size"].to_numpy()
    order = np.argsort(trees, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(trees[order])) + 1):
        yield int(trees[own[0]]), int(sizes[own[0]]), own


def _requests(leaves: pa.Table) -> pa.Table:
    """The nodes that a partition of leaves has to fetch."""
    groups, index, found = leaves["groups"][0].as_py(), leaves["idx"].to_numpy(), []
    trees = []
    for tree, size, own in _trees(leaves):
        trees.append(tree)
        found += [(tree, level, i) for level, nodes in _missing(np.sort(index[own]), size) for i in nodes.tolist()]
    found += [(_TOP, level, i) for level, nodes in _missing(np.array(trees), groups) for i in nodes.tolist()]
    trees, levels, nodes = np.array(found, np.int64).reshape(-1, 3).T
    return pa.table({"part": pa.array(np.full(len(trees), leaves["part"][0].as_py())), "tree": trees, "level": levels.astype(np.int32), "idx": nodes})


def _ways_up(own: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[dict[int, tuple], str]:
    """For each leaf the digests beside its way up (left, right), and the root."""
    levels = []
    while size > 1:
        above, beside = {}, {}
        for parent in {i // ARITY for i in own}:
            children = range(parent * ARITY, min(parent * ARITY + ARITY, size))
            digests = [own.get(i) or fetched[len(levels), i] for i in children]
            above[parent] = sha256("".join(digests).encode()).hexdigest()
            for at, i in enumerate(children):
                if i in own:
                    beside[i] = ("".join(digests[:at]), "".join(digests[at + 1:]))
        levels.append(beside)
        own, size = above, -(-size // ARITY)
    ways: dict[int, tuple] = {0: ()}
    for beside in reversed(levels):
        ways = {i: (pair, *ways[i // ARITY]) for i, pair in beside.items()}
    return ways, own[0]


def _proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Write out the proof of each leaf of a partition."""
    nodes: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, i, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "idx", "digest"))):
        nodes.setdefault(tree, {})[level, i] = digest
    index, digests = leaves["idx"].to_pylist(), leaves["leaf"].to_pylist()
    roots, proofs, where = {}, [()] * len(leaves), [0] * len(leaves)
    for tree, size, own in _trees(leaves):
        ways, roots[tree] = _ways_up({index[i]: digests[i] for i in own}, size, nodes.get(tree, {}))
        for i in own:
            proofs[i], where[i] = ways[index[i]], tree
    ways, root = _ways_up(roots, leaves["groups"][0].as_py(), nodes.get(_TOP, {}))
    proofs = [proof + ways[tree] for proof, tree in zip(proofs, where)]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in proofs])])
    pairs = pa.StructArray.from_arrays([pa.array([pair[side] for p in proofs for pair in p], pa.string()) for side in (0, 1)], names=["left", "right"])
    return pa.table({"row": leaves["row"], "group_root": [roots[t] for t in where], "root": [root] * len(leaves),
                     "proof": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)})


def merkle_proofs(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Build the tree over all ``rows`` and prove each of them.

    ``leaf_col`` holds each row's digest (see :func:`row_digest`). Leaves stand in
    ascending order of their ids, rows that repeat an id in that of their digests.
    While a level has more than one node, each three neighbours (at the end also
    two or one) get a node above: the SHA-256 of their digests, as hex text. The
    groups' roots, in ascending order of the groups, form the last tree likewise.

    Returns the columns of ``rows`` with ``group_root``, ``root`` and ``proof``
    (the digests to the ``left`` and ``right`` of the way up, at each level, joined
    to one text); these replace columns of the same names. NULL is a group, and an
    id, of its own and comes first. Repeated rows each have a leaf. Without rows
    there is no tree and the result is empty.
    """
    own = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"),
                      F.col(group_col).alias("grp"), F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"))
    leaves = _save(_placed(own), "leaves")
    below = _tree_nodes(leaves.select("tree", "size", "idx", F.col("leaf").alias("digest")))
    # One row for each group.
    roots = below.where("size = 1").select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("idx"), "digest")
    groups = roots.count()
    nodes = below.unionByName(_tree_nodes(roots.withColumn("size", F.lit(groups).cast("long")))).drop("size")

    leaves = leaves.withColumn("groups", F.lit(groups).cast("long"))
    requests = (leaves.select("part", "tree", "size", "idx", "groups").groupBy("part")
                .applyInArrow(_requests, "part long, tree long, level int, idx long"))
    fetched = requests.join(nodes, ["tree", "level", "idx"])
    row = leaves.schema["row"].dataType.simpleString()
    found = leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        _proofs, f"row {row}, group_root string, root string, proof {_PROOF}")
    new = ["group_root", "root", "proof"]
    return found.select(*[F.col(f"row.`{c}`") for c in rows.columns if c not in new], *new)
