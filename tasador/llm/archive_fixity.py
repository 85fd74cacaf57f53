"""Fixity of web archive replicas by Merkle trees over ordered offset ranges.

Each record of an archive file has a SHA-256 digest.  A leaf covers the records that
begin in one range of offsets, and each higher node covers ``fanout`` ranges of the
level below.  Replicas with equal roots are equal.  Below different roots only the
differing nodes are followed down to the records, so that comparing two replicas
moves little more than the damaged branches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import checkpointed


@dataclass(frozen=True)
class TreeShape:
    """A leaf covers ``leaf_bytes`` offsets; ``levels`` above it end in one root per file.

    The defaults cover files of up to 4 TiB.
    """

    leaf_bytes: int = 1 << 18
    fanout: int = 256
    levels: int = 3


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, offset, digest) of records with archive, offset and content."""
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    return records.select("archive", "offset", F.sha2(content, 256).alias("digest"))


def parents(nodes: DataFrame, position: str, span: int) -> DataFrame:
    """(archive, node, digest): digests of the ordered nodes or records in each span."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(position).alias("at"), "digest")))
    return (nodes.groupBy("archive", F.expr(f"{position} div {span}").alias("node"))
            .agg(F.sha2(F.concat_ws(",", F.transform(entries, lambda e: F.concat_ws(":", e["at"], e["digest"]))), 256)
                 .alias("digest")))


def tree(digests: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """The levels of the trees of all archives, leaves first and roots last."""
    levels = [checkpointed(parents(digests, "offset", shape.leaf_bytes))]
    for _ in range(shape.levels):
        levels.append(checkpointed(parents(levels[-1], "node", shape.fanout)))
    return levels


def differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Nodes or records that are missing on one side or have different digests."""
    sides = [side.groupBy("archive", key).agg(F.array_sort(F.collect_list("digest")).alias(name))
             for side, name in ((left, "expected"), (right, "found"))]
    return (sides[0].join(sides[1], ["archive", key], "full").where("NOT expected <=> found")
            .select("archive", key, "expected", "found"))


def fixity_audit(master: DataFrame, replica: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """The records in which ``replica`` differs from ``master``; none if all is well.

    Both have archive, offset (whole numbers from 0) and content (text or bytes).
    Columns: archive, offset, fault (missing, extra or changed), expected and found,
    arrays of the digests at that offset.  A null content counts as empty.  Records
    without archive or offset cannot be placed and are left out.  Records stored
    twice at one offset differ from a single one.
    """
    sides = [checkpointed(record_digests(records.where("archive IS NOT NULL AND offset IS NOT NULL")))
             for records in (master, replica)]
    trees = [tree(side, shape) for side in sides]
    # The roots first, then only the children of nodes that differ.
    open_nodes = differing(trees[0][-1], trees[1][-1], "node").select("archive", "node")
    for left, right in list(zip(*trees))[-2::-1]:
        below = [level.withColumn("above", F.expr(f"node div {shape.fanout}"))
                 .join(open_nodes.withColumnRenamed("node", "above"), ["archive", "above"], "left_semi")
                 for level in (left, right)]
        open_nodes = checkpointed(differing(*below, "node").select("archive", "node"))
    suspects = [side.withColumn("node", F.expr(f"offset div {shape.leaf_bytes}"))
                .join(open_nodes, ["archive", "node"], "left_semi") for side in sides]
    fault = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return differing(*suspects, "offset").select("archive", "offset", fault.alias("fault"), "expected", "found")
