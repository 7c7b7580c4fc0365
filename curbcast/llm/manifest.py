"""A Merkle manifest of a dataset: proof that each document is the one that was signed off.

Every document is a leaf, every 16 neighbouring digests have a digest of their own, and
so on up to the root of the source; the sources' roots have a tree of the same kind.
Trees are stored in aligned blocks of 16^3 digests with the levels above them.  Inside
a block the nodes are in van Emde Boas order: the upper half of the levels first, then
each subtree below them, both laid out by the same rule.  So a document's siblings lie
in few neighbouring places at every level, whatever the size of a page in memory.  The
roots of blocks are the leaves of the next blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.sources.store import checkpointer

FANOUT = 16
BLOCK_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST = 64
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*fields: str) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [F.col(field).cast("string") for field in fields or FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


@cache
def node_places(levels: int) -> list[np.ndarray]:
    """Where the nodes of each level are stored, from the root down, in a tree of so many levels."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = node_places(levels // 2), node_places(levels - levels // 2)
    sizes = [sum(map(len, part)) for part in (upper, lower)]
    starts = sizes[0] + sizes[1] * np.arange(FANOUT ** (levels // 2))
    return upper + [(starts[:, None] + level).ravel() for level in lower]


def laid_out(digests: list[str], levels: int) -> bytes:
    """The nodes of a block with these leaves, its root first."""
    places = node_places(levels + 1)
    nodes = np.zeros(sum(map(len, places)), f"S{_DIGEST}")
    count = len(digests)
    nodes[places[-1][:count]] = np.array(digests, nodes.dtype)
    end = places[-1][count - 1]
    for above, below in zip(places[-2::-1], places[:0:-1]):
        for k, first in enumerate(range(0, count, FANOUT)):
            nodes[above[k]] = hashlib.sha256(nodes[below[first : min(first + FANOUT, count)]].tobytes()).hexdigest()
        count = k + 1
        end = max(end, above[k])
    return nodes[: end + 1].tobytes()


def siblings(block: bytes, count: int, levels: int) -> list[list[tuple[bytes, bytes]]]:
    """Per level from the leaves up, the digests before and after each node among its siblings."""
    nodes = np.frombuffer(block, f"S{_DIGEST}")
    found = []
    for places in node_places(levels + 1)[:0:-1]:
        level = []
        for first in range(0, count, FANOUT):
            run = nodes[places[first : min(first + FANOUT, count)]].tobytes()
            level += [(run[:own], run[own + _DIGEST :]) for own in range(0, len(run), _DIGEST)]
        found.append(level)
        count = -(-count // FANOUT)
    return found


def with_positions(rows: DataFrame, group: list[str], order: list[str], save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Number the rows of each group from 0 in this order, with ``size``, the rows of the group.

    Rows are dealt by ranges of group and order, so a group of any size is numbered
    in parts, each from the number of rows in the parts before it.
    """
    placed = save(rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*group, "part").agg(F.count("*").alias("part_rows")).select(
        *(F.col(name).alias(f"{name}_of_part") for name in [*group, "part"]),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_rows").over(whole).alias("size"),
    )
    inside = Window.partitionBy(*group, "part").orderBy(*order)
    same = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"{name}_of_part")) for name in [*group, "part"]))
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1).join(parts, same)
    return numbered.withColumn("position", F.col("rows_before") + F.col("place")).select(*rows.columns, "position", "size")


def _blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    """One row per block: its leaves in order, and ``nodes`` in stored order.

    ``levels`` are those above the leaves, and ``whole`` tells if the block is a tree of its own.
    """
    members = F.struct("position", *(c for c in nodes.columns if c not in ("tree", "position", "size")))
    most = FANOUT**block_levels
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / most).alias("block")).agg(
        F.sort_array(F.collect_list(members)).alias("leaves")
    )
    levels = sum((F.col("size") > FANOUT**level).cast("int") for level in range(block_levels))
    blocks = blocks.withColumn("levels", levels).withColumn("whole", F.col("size") <= most)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = [laid_out(found.as_py(), levels.as_py()) for found, levels in zip(batch.column("digests"), batch.column("levels"))]
            kept = batch.drop_columns(["digests"])
            tops = pa.array([block[:_DIGEST].decode() for block in built])
            yield pa.RecordBatch.from_arrays([*kept.columns, tops, pa.array(built, pa.binary())], [*kept.schema.names, "top", "nodes"])

    schema = blocks.select("*", F.lit("").alias("top"), F.lit(b"").alias("nodes")).schema
    return blocks.withColumn("digests", F.col("leaves.digest")).mapInArrow(build, schema)


def _trees(nodes: DataFrame, block_levels: int, save: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """The stored blocks of all trees, from the leaves up.

    ``nodes`` has ``tree``, ``position``, ``size`` and ``digest``; further columns stay with the leaves.
    """
    stages = []
    while True:
        stages.append(save(_blocks(nodes, block_levels)))
        higher = stages[-1].where("not whole")
        if higher.isEmpty():
            return stages
        blocks = F.ceil(F.col("size") / FANOUT**block_levels)
        nodes = higher.select("tree", F.col("block").alias("position"), blocks.alias("size"), F.col("top").alias("digest"))


def _tree_tops(stages: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (blocks.where("whole").select("tree", "top") for blocks in stages))


def _with_paths(blocks: DataFrame, tops: DataFrame, higher: DataFrame | None) -> DataFrame:
    """Join each block to the path from its root upwards, and to the root of its tree."""
    joined = blocks.where("whole").join(tops, "tree")
    if higher is None:
        return joined
    higher = higher.withColumnRenamed("position", "block")
    return joined.unionByName(blocks.where("not whole").join(higher, ["tree", "block"]))


def _node_paths(blocks: DataFrame) -> DataFrame:
    """The path of every leaf of these blocks: its siblings at each level, up to the last root."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = siblings(row["nodes"], row["count"], row["levels"])
                paths = []
                for k in range(row["count"]):
                    own = [level[k // FANOUT**up] for up, level in enumerate(levels)]
                    paths.append([{"before": before.decode(), "after": after.decode()} for before, after in own] + row["path"])
                first = row["first"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["tree"]] * len(paths), pa.int64()),
                        pa.array(range(first, first + len(paths)), pa.int64()),
                        pa.array([row["tree_root"]] * len(paths), pa.string()),
                        pa.array(paths, _PATH),
                    ],
                    ["tree", "position", "tree_root", "path"],
                )

    found = blocks.select(
        "tree", F.col("leaves")[0]["position"].alias("first"), F.size("leaves").alias("count"), "levels", "nodes", "tree_root", "path"
    )
    return found.mapInArrow(find, "tree long, position long, tree_root string, path array<struct<before:string,after:string>>")


def _climbed(blocks: DataFrame) -> DataFrame:
    """Each leaf's digest of its siblings, and the root that follows from its claimed digest."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proofs, roots = [], []
            for nodes, height, path, claims in zip(*(batch.column(name) for name in ("nodes", "levels", "path", "claims"))):
                claims = claims.as_py()
                above = [(step["before"].encode(), step["after"].encode()) for step in path.as_py()]
                levels = siblings(nodes.as_py(), len(claims), height.as_py())
                found, folded = [], []
                for k, claim in enumerate(claims):
                    if k % FANOUT == 0:
                        upper = [level[k // FANOUT**up] for up, level in enumerate(levels) if up] + above
                        rest = b"".join(map(b"".join, upper))
                    own = [levels[0][k]] if levels else []
                    found.append(hashlib.sha256(b"".join(map(b"".join, own)) + rest).hexdigest())
                    for before, after in own + upper:
                        claim = hashlib.sha256(before + claim.encode() + after).hexdigest()
                    folded.append(claim)
                proofs.append(found)
                roots.append(folded)
            kept = batch.select(["leaves", "tree_root"])
            added = [pa.array(values, pa.list_(pa.string())) for values in (proofs, roots)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *added], [*kept.schema.names, "proofs", "roots"])

    empty = F.lit(None).cast("array<string>")
    schema = blocks.select("leaves", "tree_root", empty.alias("proofs"), empty.alias("roots")).schema
    return blocks.select("leaves", "tree_root", "nodes", "levels", "path", F.col("leaves.claimed").alias("claims")).mapInArrow(climb, schema)


def audited(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of a dataset and hold what its documents are now against it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest of the document that was
    signed off) and ``claimed`` (that of the document as it is now).  Returns per row
    ``leaf``, ``subroot`` (its source's root), ``root``, ``proof_sha256`` (the digest of
    its siblings up to the root), ``folded_root`` (the root that follows from ``claimed``
    and those siblings) and ``verified``, whether that is the root.

    Leaves of a source are in order of ``doc_id``, then of digest; sources are in order
    of their bytes; nulls come first in both.  Equal rows are leaves of their own.  An
    empty dataset has no rows and no root.
    """
    save = checkpointer(leaves.sparkSession)
    # equal rows get numbers, so that they can be dealt over several tasks
    rows = save(leaves.select("doc_id", "source", "leaf", "claimed", F.monotonically_increasing_id().alias("copy")))
    rows = with_positions(rows, ["source"], ["doc_id", "leaf", "copy"], save)
    sources = save(with_positions(rows.where("position = 0").select("source"), [], ["source"], save))
    trees = sources.select(F.col("source").alias("source_of_tree"), F.col("position").alias("tree"))
    nodes = rows.join(trees, F.col("source").eqNullSafe(F.col("source_of_tree"))).select(
        "tree", "position", "size", F.col("leaf").alias("digest"), "doc_id", "claimed"
    )
    stages = _trees(nodes, block_levels, save)
    subroots = _tree_tops(stages).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("top").alias("digest"))
    subroots = subroots.withColumn("size", F.lit(sources.count()))
    upper_stages = _trees(subroots, block_levels, save)
    root = _tree_tops(upper_stages).first()

    path = F.array().cast("array<struct<before:string,after:string>>")
    tops = _tree_tops(upper_stages).select("tree", F.col("top").alias("tree_root"), path.alias("path"))
    paths = None
    for blocks in reversed(upper_stages):
        paths = _node_paths(_with_paths(blocks, tops, paths))
    tops = save(paths.select(F.col("position").alias("tree"), "path").join(_tree_tops(stages).withColumnRenamed("top", "tree_root"), "tree"))
    paths = None
    for blocks in reversed(stages[1:]):
        paths = save(_node_paths(_with_paths(blocks, tops, paths)))
    found = _climbed(_with_paths(stages[0], tops, paths)).select("tree_root", F.explode(F.arrays_zip("leaves", "proofs", "roots")).alias("found"))
    return found.select(
        "found.leaves.doc_id",
        F.col("found.leaves.digest").alias("leaf"),
        F.col("tree_root").alias("subroot"),
        F.lit(root and root["top"]).cast("string").alias("root"),
        F.col("found.proofs").alias("proof_sha256"),
        F.col("found.roots").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
