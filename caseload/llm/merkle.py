"""A Merkle manifest of a table: one root hash for all rows, and a proof of membership for each.

Every group of rows (a source, say) has a tree of its own, whose leaves are
the hashes of its rows in order. Runs of three nodes are hashed into their
parent until one node remains, the group's subroot; the subroots are the
leaves of a last tree with the root. A changed row can then be told from its
own hash and the siblings that it meets on the way up.

The siblings come from pointer jumping. At first each node knows its siblings
and points to its parent. Every round joins the nodes to those they point to
and appends what these know, which doubles the distance covered, so that
trees of any height take a handful of joins. Rows of one large group are
spread like all others: no step brings the rows of a group together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.staging import stage

RUN = 3
#: Levels that one pass over the nodes adds; it hashes up to 3^5 neighbours in one place.
LEVELS = 5
#: The number of the tree over the subroots; groups count from 0.
TOP = -1
#: Nodes that may be broadcast in a join, of some hundred bytes each.
MOST_BROADCAST = 5_000

STEP = "struct<left:binary,right:binary>"
CLIMBED = "struct<top:binary,steps:array<struct<level:int,place:int,left:binary,right:binary>>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 in hex of a row's values, each as its length in bytes, a colon and its text; `-` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root in hex that a leaf hash and its siblings, from the lowest level up, lead to."""
    def parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(step["left"])), node, F.lower(F.hex(step["right"]))), 256)

    return F.aggregate(proof, leaf, parent)


def _levels(size: Column) -> Column:
    """Levels above a tree's leaves."""
    return F.size(F.filter(F.array(*[F.lit(RUN**i) for i in range(39)]), lambda most: most < size))


def _height(size: int) -> int:
    return next(i for i in range(64) if RUN**i >= size)


def _ranges(rows: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """`rows` cut into sorted ranges, so that a large group covers several, and a table of each group's ranges.

    That table has a row per group and range `part`: what to add to a row's
    place in the range for its position in the group, and the group's size.
    """
    ranged = stage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("part", F.spark_partition_id())
                   .withColumn("place", F.monotonically_increasing_id()), "ranges")
    parts = Window.partitionBy(group)
    before = F.sum("count").over(parts.orderBy("part")) - F.col("count") - F.col("first")
    runs = ranged.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("count"))
    return ranged, runs.select(group, "part", before.alias("shift"), F.sum("count").over(parts).alias("size"))


def _number(ranged: DataFrame, runs: DataFrame, group: str) -> DataFrame:
    """The rows with their `position` in the group, from 0, and what `runs` says of the group."""
    return (ranged.join(runs, [group, "part"]).withColumn("position", F.col("place") + F.col("shift"))
            .drop("part", "place", "shift"))


def climb(nodes: list[bytes], levels: int) -> tuple[bytes, list[tuple]]:
    """The node `levels` above neighbouring nodes, and (level, place, left, right siblings) of all nodes below it."""
    steps = []
    for level in range(levels):
        runs = [nodes[i:i + RUN] for i in range(0, len(nodes), RUN)]
        steps += [(level, RUN * k + i, b"".join(run[:i]), b"".join(run[i + 1:]))
                  for k, run in enumerate(runs) for i in range(len(run))]
        nodes = [hashlib.sha256("".join(node.hex() for node in run).encode()).digest() for run in runs]
    return nodes[0], steps


def _climbed(nodes: Column, levels: Column) -> Column:
    """`climb` for a column of arrays: struct(top, steps)."""
    names = ("level", "place", "left", "right")
    kind = pa.struct([("top", pa.binary()), ("steps", pa.list_(pa.struct(
        list(zip(names, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)))))])

    @F.arrow_udf(CLIMBED)
    def climb_all(nodes: pa.Array, levels: pa.Array) -> pa.Array:
        found = (climb(*pair) for pair in zip(nodes.to_pylist(), levels.to_pylist(), strict=True))
        return pa.array([{"top": top, "steps": [dict(zip(names, s, strict=True)) for s in steps]}
                         for top, steps in found], kind)

    return climb_all(nodes, levels)


def _grow(leaves: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from their leaves (tree, position, size, hash), the largest of them of `most` leaves.

    Returns the nodes (tree, level, position, is_child_of_root, left, right)
    in several tables, and the roots (tree, hash).
    """
    nodes, roots, base = [], [leaves.where("size = 1").select("tree", "hash")], 0
    block = RUN**LEVELS
    while most > 1:
        blocks = (leaves.where("size > 1").groupBy("tree", "size", F.expr(f"position div {block}").alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("position", "hash"))).alias("nodes"))
                  .withColumn("levels", F.least(_levels(F.col("size")), F.lit(LEVELS))))
        climbed = stage(blocks.select("tree", "size", "block", "levels",
                                      _climbed(F.col("nodes.hash"), F.col("levels")).alias("found")), "tree-levels")
        steps = climbed.select("tree", "size", "block", "levels", F.explode("found.steps").alias("step"))
        wide = F.element_at(F.array(*[F.lit(RUN**(LEVELS - i)) for i in range(LEVELS)]), F.col("step.level") + 1)
        nodes.append(steps.select(
            "tree", (F.col("step.level") + base).alias("level"),
            (F.col("block") * wide + F.col("step.place")).alias("position"),
            ((F.col("size") <= block) & (F.col("step.level") + 1 == F.col("levels"))).alias("is_child_of_root"),
            "step.left", "step.right"))
        leaves = climbed.select("tree", F.col("block").alias("position"),
                                F.expr(f"(size + {block - 1}) div {block}").alias("size"), F.col("found.top").alias("hash"))
        roots.append(leaves.where("size = 1").select("tree", "hash"))
        most, base = -(-most // block), base + LEVELS
    return nodes, reduce(DataFrame.unionAll, roots)


def _paths_to_root(nodes: DataFrame, height: int) -> DataFrame:
    """Rows (node, path): the siblings from each node up to the root, for nodes (node, up, path) that know one level."""
    distance = 1
    while distance < height:
        nodes = stage(nodes, "paths")
        # Only these can lie `distance` levels above another node of the table, which holds no leaves.
        above = nodes.where((F.col("node.tree") == TOP) | (F.col("node.level") > distance)).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        # High up, few nodes stand above many: then the join must not send each one's descendants to one task.
        if above.count() <= MOST_BROADCAST:
            above = F.broadcast(above)
        nodes = nodes.join(above, "up", "left").select(
            "node", F.col("next").alias("up"),
            F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more")).alias("path"))
        distance *= 2
    return stage(nodes.select("node", "path"), "paths")


def prove_rows(rows: DataFrame, group: Column, order: Column, leaf: Column) -> DataFrame:
    """One row per input row: struct `row` of its columns, leaf, subroot, root (hex) and proof.

    `leaf` is the row's hash in hex. Groups are ordered by their name in UTF-8
    and the group without a name comes first. Within a group, rows ascend by
    `order`, null first; rows equal in it go by their leaf, so that the result
    does not depend on how the table is stored. The proof lists the left and
    right siblings of each level from the leaf to the root; `fold_proof` turns
    them back into the root. An only row has an empty proof and is the root.
    """
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    ranged, runs = _ranges(rows.select(F.struct("*").alias("row"), name.alias("name"), order.alias("order"),
                                       leaf.alias("leaf")), "name", ["order", "leaf"])
    groups = runs.groupBy("name").agg(F.max("size").alias("rows")).withColumn("all", F.lit(0))
    groups = stage(_number(*_ranges(groups, "all", ["name"]), "all"), "groups")
    count, most = groups.agg(F.count("*"), F.coalesce(F.max("rows"), F.lit(0))).first()
    runs = runs.join(groups.select("name", F.col("position").alias("tree")), "name")
    leaves = stage(_number(ranged, runs, "name").select("tree", "position", "size", "leaf", "row"), "leaves")

    low, subroots = _grow(leaves.select("tree", "position", "size", F.unhex("leaf").alias("hash")), most)
    high, root = _grow(subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("position"),
                                       F.lit(count).alias("size"), "hash"), count)

    def node(tree: Column, level: Column, position: Column) -> Column:
        return F.struct(tree.cast("bigint").alias("tree"), level.cast("int").alias("level"),
                        position.cast("bigint").alias("position"))

    tree, level, position = F.col("tree"), F.col("level"), F.col("position")
    parent = node(tree, level + 1, F.expr(f"position div {RUN}"))
    subroot = node(F.lit(TOP), F.lit(0), tree)
    up = F.when(~F.col("is_child_of_root"), parent).when(tree != TOP, subroot)
    step = F.array(F.struct("left", "right")).cast(f"array<{STEP}>").alias("path")
    everything = rows.sparkSession.createDataFrame(
        [], "tree bigint, level int, position bigint, is_child_of_root boolean, left binary, right binary")
    everything = reduce(DataFrame.unionByName, [*low, *high], everything)
    is_leaf = (tree != TOP) & (level == 0)
    paths = _paths_to_root(everything.where(~is_leaf).select(node(tree, level, position).alias("node"), up.alias("up"),
                                                             step), _height(most) + _height(count))

    first = everything.where(is_leaf).select("tree", "position", up.alias("up"), step)
    none = F.array().cast(f"array<{STEP}>")
    own = (leaves.join(first, ["tree", "position"], "left")
           .select("row", "leaf", "size", F.coalesce("up", subroot).alias("up"), F.coalesce("path", none).alias("path")))
    proven = (own.join(paths.select(F.col("node").alias("up"), F.col("path").alias("more")), "up", "left")
              .withColumn("proof", F.concat("path", F.coalesce("more", none))))
    to_subroot = F.slice("proof", F.lit(1), _levels(F.col("size")))
    return (proven.crossJoin(F.broadcast(root.select(F.lower(F.hex("hash")).alias("root"))))
            .select("row", "leaf", fold_proof(F.col("leaf"), to_subroot).alias("subroot"), "root", "proof"))
