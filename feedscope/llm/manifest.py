"""A Merkle manifest of a dataset: one root digest, and for each row a witness against it.

Rows are leaves of a tree for their group, and the roots of the groups are leaves of one
more tree. A tree grows by appending nodes in order: a new node closes the open subtrees of
its height, and each of the two that meet adds the other's digest to the witnesses of its
leaves. Aligned blocks of leaves are grown apart from each other, and their roots are then
appended to a tree of their own, whose witnesses continue those of the blocks.

A digest is the lower-case hex SHA-256 of the digests below it, joined as text. A node that
has no neighbour in its pair is hashed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedscope import runtime
from feedscope.llm.ranking import ranked

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 12  # of a block, which has 4096 nodes at most


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null is '-'."""
    def field(c: Column) -> Column:
        value = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(c) for c in columns)), 256)


def grow(nodes: Sequence[bytes], levels: int | None = None) -> tuple[bytes, np.ndarray]:
    """Append ``nodes`` to an empty tree. Returns its root and a row of sibling digests for
    each node, from the lowest level up, empty where a node was hashed alone. The tree ends
    at its first single node, or ``levels`` above its leaves."""
    height = (len(nodes) - 1).bit_length() if levels is None else levels
    witnesses = np.zeros((len(nodes), height), "S64")
    digest = lambda *below: hashlib.sha256(b"".join(below)).hexdigest().encode()
    open_: list[tuple[int, int, bytes]] = []  # height, first leaf and digest of each subtree

    def join(level: int, first: int, node: bytes, last: int) -> tuple[int, int, bytes]:
        while open_ and open_[-1][0] == level:
            _, start, left = open_.pop()
            witnesses[start:first, level] = node
            witnesses[first:last, level] = left
            level, first, node = level + 1, start, digest(left, node)
        return level, first, node

    for k, node in enumerate(nodes):
        open_.append(join(0, k, node, k + 1))
    level, first, node = open_.pop()
    while level < height:
        level, first, node = join(level + 1, first, digest(node), len(nodes))
    return node, witnesses


def _grow_block(levels: int):
    def grow_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        alone = block.column("n_ranked")[0].as_py() <= 1 << levels
        root, witnesses = grow([d.encode() for d in block.column("digest").to_pylist()], None if alone else levels)
        n, height = witnesses.shape
        flat = pa.array(witnesses.reshape(-1).tolist(), pa.binary()).cast(pa.string())
        siblings = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), flat)
        return block.append_column("siblings", siblings).append_column("root", pa.array([root.decode()] * n))

    return grow_block


def witnessed(leaves: DataFrame, largest: int, levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the ``root`` of their ``tree`` and the ``steps`` that lead there from
    each ``digest``: what comes before and after the digest so far.

    ``position`` and ``n_ranked`` give the place of a leaf in its tree and the number of its
    leaves, which is at most ``largest``. A block has as many ``levels``.
    """
    schema = StructType([*leaves.schema.fields, StructField("siblings", ArrayType(StringType())), StructField("root", StringType())])
    block = F.shiftright("position", levels)
    grown = runtime.store(leaves.groupBy("tree", block).applyInArrow(_grow_block(levels), schema), "witnesses")

    def step(sibling: Column, level: Column) -> Column:
        second = F.getbit("position", level) == 1
        return F.struct(F.when(second, sibling).otherwise("").alias("before"), F.when(second, "").otherwise(sibling).alias("after"))

    lower = grown.select(*leaves.columns, "root", F.transform("siblings", step).alias("steps"))
    if largest <= 1 << levels:
        return lower
    roots = grown.where(F.col("position") % (1 << levels) == 0).select(
        "tree", block.alias("position"), F.ceil(F.col("n_ranked") / (1 << levels)).alias("n_ranked"), F.col("root").alias("digest")
    )
    above = witnessed(roots, -(-largest >> levels), levels).select(
        F.col("tree").alias("of"), F.col("position").alias("block"), F.col("root").alias("top"), F.col("steps").alias("more")
    )
    return lower.join(above, (block == F.col("block")) & F.col("tree").eqNullSafe(F.col("of"))).select(
        *leaves.columns, F.col("top").alias("root"), F.concat("steps", "more").alias("steps")
    )


def _largest(leaves: DataFrame) -> int:
    return leaves.agg(F.max("n_ranked")).first()[0] or 0


def manifest(rows: DataFrame, columns: Sequence[str] = COLUMNS, by: str = "lang", order: str = "doc_id",
             keep: Sequence[str] = ("doc_id",), levels: int = LEVELS) -> DataFrame:
    """The ``keep`` columns of each row with its digest over ``columns`` (``leaf``), the root of
    its group (``subroot``), the ``root`` of all, and the ``steps`` that ``fold`` takes from
    the leaf to the root.

    Groups are the values of ``by``, null first, in the order of their bytes. Leaves follow
    ``order``, null first; rows that tie follow their digest, so equal tables have equal
    roots. An empty table gives no rows. ``levels`` sets the size of a block, not the result.
    """
    leaves = ranked(
        rows.select(F.struct(*(rows[f"`{c}`"] for c in keep)).alias("row"), rows[f"`{order}`"].alias("key"),
                    rows[f"`{by}`"].cast("string").alias("tree"), row_digest(*(rows[f"`{c}`"] for c in columns)).alias("digest")),
        ["key", "digest"], "tree",
    ).drop("key")
    placed = witnessed(leaves, _largest(leaves), levels)
    groups = ranked(placed.where("position = 0").select(F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"])
    groups = groups.withColumn("tree", F.lit(None).cast("string"))
    top = witnessed(groups, _largest(groups), levels).select("name", F.col("root").alias("top"), F.col("steps").alias("more"))
    return placed.join(runtime.broadcast_if_small(top, 20_000), F.col("tree").eqNullSafe(F.col("name"))).select(
        "row.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("steps", "more").alias("steps"),
    )


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest leads to; a changed row leads to another one."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
