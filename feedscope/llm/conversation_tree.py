"""The tree of shared beginnings of conversations.

Conversations are sorted by the digests of their turns, so those that share a beginning
stand next to each other, and the least number of turns shared by neighbours between two of
them is what they share. A sparse table gives that minimum for any stretch. From the first
conversation with a beginning, two binary searches over the table find how far it reaches
to the left and to the right: these are its members. All figures of a node are sums over
its stretch, so stretches that cross the border of a block are added up afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope import runtime
from feedscope.llm.mixing import WORDS
from feedscope.llm.ranking import ranked

BLOCK = 16  # 65,536 conversations, as a power of two
_TURN = 16  # bytes of a digest


def turn_paths(turns: DataFrame) -> DataFrame:
    """conv_id, path (the digests of its turns in a row) and words (of each turn)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    step = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    known = turns.where(F.col("conv_id").isNotNull())
    steps = known.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words"))


def _least(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: row k holds the minimum of each 2**k values in a row."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _least_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of values[first:last] for each non-empty stretch."""
    level = np.frexp(last - first)[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        of = level == k
        out[of] = np.minimum(table[k][first[of]], table[k][last[of] - (1 << k)])
    return out


def _reach(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with row ``at``. Value i of the table is
    what row i shares with the row before it."""
    first, last = at.copy(), at.copy()
    for k in reversed(range(len(table))):
        level, step = table[k], 1 << k
        begin = first - step + 1
        far = (begin >= 1) & (level[np.maximum(begin, 0)] >= depth)
        first = np.where(far, first - step, first)
        far = (last + step < len(table[0])) & (level[np.minimum(last + 1, len(level) - 1)] >= depth)
        last = np.where(far, last + step, last)
    return first, last


def _shared(turns: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many turns each row shares with the one before; the first row shares none."""
    size = np.diff(start)
    both = np.minimum(size[1:], size[:-1])
    ends = np.concatenate([[0], np.cumsum(both)])
    within = np.arange(ends[-1]) - np.repeat(ends[:-1], both)
    left, right = np.repeat(start[:-2], both) + within, np.repeat(start[1:-1], both) + within
    differ = np.append(np.flatnonzero((turns[left] != turns[right]).any(axis=1)), ends[-1])
    return np.concatenate([[0], np.minimum(differ[np.searchsorted(differ, ends[:-1])] - ends[:-1], both)])


_NODE = {
    "node": pa.string(), "parent": pa.string(), "open": pa.bool_(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
    "first": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(), "n_ends": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "shared_words": pa.int64(), "words_above": pa.int64(),
}
_NODE_DDL = "block long, " + ", ".join(f"{k} {'string' if t == pa.string() else 'boolean' if t == pa.bool_() else 'long'}" for k, t in _NODE.items())


def _digests(path: bytes, upto: int) -> np.ndarray:
    """Names of the first beginnings of a path, from the one without turns."""
    digest, out = hashlib.md5(), []
    for depth in range(upto + 1):
        out.append(digest.hexdigest())
        digest.update(path[depth * _TURN : (depth + 1) * _TURN])
    return np.array(out, object)


def _nodes(key: tuple, rows: pa.Table) -> pa.Table:
    """The nodes of a block, whose rows include its neighbours on either side."""
    rows = rows.sort_by("position")
    position = rows.column("position").to_numpy()
    conv = rows.column("conv_id").to_numpy()
    paths = rows.column("path").to_pylist()
    size = np.array([len(p) for p in paths]) // _TURN
    start = np.concatenate([[0], np.cumsum(size)])
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    words = np.concatenate([[0], np.cumsum(rows.column("words").combine_chunks().flatten().to_numpy())]).astype(np.int64)
    words_upto = lambda row, depth: words[start[row] + depth] - words[start[row]]

    own = np.flatnonzero(rows.column("own").to_numpy(zero_copy_only=False))
    low, high = own[0], own[-1] + 1
    shared = _shared(turns, start)
    if low == 0:
        shared[0] = -1  # nothing comes before, not even with an empty beginning
    after = np.append(shared[1:], -1)
    table, least_conv = _least(shared), _least(conv)

    # Each beginning at the first of its rows in the block.
    new = shared[own] + 1
    new[0] = 0
    count = size[own] - new + 1
    at = np.repeat(own, count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - new, count)

    first, last = _reach(table, at, depth)
    open_ = (first < low) | (last >= high)
    left, right = np.maximum(first, low), np.minimum(last + 1, high)
    up_first, up_last = _reach(table, at, np.maximum(depth - 1, 0))
    up_open = (up_first < low) | (up_last >= high)

    def among(rows_: np.ndarray, values: np.ndarray) -> np.ndarray:
        """How many of the rows in each stretch have the node's depth as their value."""
        keys = np.sort(values[rows_] * len(conv) + rows_)
        return np.searchsorted(keys, depth * len(conv) + right) - np.searchsorted(keys, depth * len(conv) + left)

    whole = np.arange(len(conv))
    ends = among(whole, size)
    fresh = first >= low  # else the first row shares the beginning with the block before
    children = among(whole[size > shared], shared) + (fresh & (size[at] > depth))
    leaf = np.concatenate([[0], np.cumsum(after < size)])
    common = np.concatenate([[0], np.cumsum(words_upto(whole, np.maximum(shared, 0)))])

    border = [_digests(paths[low], max(shared[low], 0)), _digests(paths[high - 1], max(after[high - 1], 0))]

    def name(which: np.ndarray, depth: np.ndarray, to_left: np.ndarray) -> np.ndarray:
        out = np.full(len(at), None, object)
        for of, names in ((which & to_left, border[0]), (which & ~to_left, border[1])):
            out[of] = names[depth[of]]
        return out

    node = name(open_, depth, first < low)
    for k in np.flatnonzero((ends > 0) & ~open_):
        node[k] = hashlib.md5(paths[at[k]][: depth[k] * _TURN]).hexdigest()
    inner = depth > 0
    up = _least_between(least_conv, np.maximum(up_first, low), np.minimum(up_last + 1, high))
    columns = {
        "node": node,
        "parent": name(up_open & inner, depth - 1, up_first < low),
        "open": open_,
        "conv_id": _least_between(least_conv, left, right),
        "parent_conv_id": pa.array(up, mask=up_open | ~inner),
        "first": position[left],
        "depth": depth,
        "n_convs": right - left,
        "n_ends": ends,
        "n_children": children,
        "n_leaves": leaf[right] - leaf[left],
        "shared_words": common[right] - common[left + fresh],
        "words_above": words_upto(at, np.maximum(depth - 1, 0)),
    }
    out = pa.table({k: pa.array(v, _NODE[k]) if isinstance(v, np.ndarray) else v for k, v in columns.items()})
    return out.add_column(0, "block", pa.array(np.full(len(at), key[0].as_py())))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Nodes for all distinct beginnings of conversations, and the conversations in order.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by number, null
    first, and by a digest of their content where numbers tie; a null role or text is empty.
    Turns without a conv_id belong to no conversation.
    A row of ``conversations`` (conv_id, distinct) counts even without a turn. A whole
    conversation is held as 24 bytes for each turn. Without rows there are no nodes.

    Nodes: ``node`` (a name, where conversations end there), conv_id (smallest member), depth
    (turns), parent_conv_id, ``first`` and n_convs (its members are that many conversations
    from position ``first`` on), n_ends (members without further turns, which come first),
    n_children, n_leaves (nodes below or at it without children) and saved_tokens (words that
    are there again, in the last turns of all nodes below or at it).
    Conversations: conv_id, position and the ``node`` where they end.
    """
    paths = turn_paths(turns)
    if conversations is not None:
        paths = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).join(paths, "conv_id", "left")
        paths = paths.select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"),
                             F.coalesce("words", F.array().cast("array<long>")).alias("words"))
    rows = ranked(paths, ["path", "conv_id"])
    home, place = F.shiftright("position", block), F.col("position") % (1 << block)
    # The rows at its borders also go to the neighbouring block.
    before = F.when((place == 0) & (home > 0), home - 1)
    after = F.when((place == (1 << block) - 1) & (F.col("position") + 1 < F.col("n_ranked")), home + 1)
    dealt = rows.select("position", "conv_id", "path", "words", home.alias("home"),
                        F.explode(F.array_compact(F.array(home, before, after))).alias("block"))
    dealt = dealt.withColumn("own", F.col("home") == F.col("block")).drop("home")
    found = runtime.store(dealt.groupBy("block").applyInArrow(_nodes, _NODE_DDL), "conversation-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_ends", "n_children", "n_leaves", "shared_words")]
    same = [F.min(c).alias(c) for c in ("block", "parent", "conv_id", "first", "depth", "words_above")]
    crossing = runtime.store(found.where("open").groupBy("node").agg(*sums, *same), "crossing-nodes")
    # Names are looked up for each block, so that a parent with many children is no hot key.
    names = crossing.select("node", F.col("conv_id").alias("parent_of"))
    names = found.where("open").select("block", "node").distinct().join(names, "node").withColumnRenamed("node", "parent")
    nodes = found.where("not open").drop("open").unionByName(crossing, allowMissingColumns=True).join(names, ["block", "parent"], "left")
    nodes = nodes.select(
        "node", "conv_id", "depth", F.coalesce("parent_of", "parent_conv_id").alias("parent_conv_id"), "first", "n_convs",
        "n_ends", "n_children", "n_leaves", (F.col("shared_words") - (F.col("n_convs") - 1) * F.col("words_above")).alias("saved_tokens"),
    )
    return nodes, rows.select("conv_id", "position", F.md5("path").alias("node"))
