"""Mixing overlapping sources to target weights with a minimum-cost flow.

Documents are summed up by membership pattern, the set of sources that they belong to.
The words of each pattern then flow to the quotas of its sources. Reading a pattern again
costs more each time, so repetition is spread evenly and used last. What a pattern owes
is filled with documents in a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope import runtime

MAX_REPEATS = 3
SLOTS = 1 << 16  # steps of the seeded order; a pattern's share is met to within one step
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict, weights: Sequence[float], most: int = MAX_REPEATS) -> dict:
    """Share the total size among the sources by weight. Sources take the weights in the
    order of their names, null last, starting over when they run out. None gets more than
    ``most`` times its size; the excess is shared among the others in the same way."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets, rest, free = {}, float(sum(sizes.values())), names
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            rest -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def route(patterns: Sequence[tuple[frozenset, int]], quotas: dict, most: int = MAX_REPEATS) -> list[int]:
    """How many words to take from each pattern (its sources and size) so that the quotas
    are met as far as possible and at the least cost; pass k over a pattern costs k a word."""
    start, end = "start", "end"
    room: dict = {}  # arc -> [capacity, cost], with arcs (from, to, pass)
    out: dict = {start: [], end: []}

    def arc(a, b, capacity: int, cost: int, k: int = 0) -> None:
        for x, y, c, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            room[x, y, k] = [c, price]
            out.setdefault(x, []).append((y, k))

    for p, (members, size) in enumerate(patterns):
        for k in range(most):
            arc(start, ("pattern", p), size, k, k)
        for s in members:
            arc(("pattern", p), ("source", s), most * size, 0)
    for s, quota in quotas.items():
        arc(("source", s), end, quota, 0)
    while True:
        cost, came, waiting = {start: 0}, {}, deque([start])
        while waiting:
            a = waiting.popleft()
            for b, k in out[a]:
                capacity, price = room[a, b, k]
                if capacity and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], came[b] = cost[a] + price, (a, k)
                    if b not in waiting:
                        waiting.append(b)
        if end not in came:
            return [sum(room[("pattern", p), start, k][0] for k in range(most)) for p in range(len(patterns))]
        path, b = [], end
        while b != start:
            a, k = came[b]
            path.append((a, b, k))
            b = a
        flow = min(room[x][0] for x in path)
        for a, b, k in path:
            room[a, b, k][0] -= flow
            room[b, a, k][0] += flow


def mix_sources(
    documents: DataFrame, weights: Sequence[float], seed: int = 0, most: int = MAX_REPEATS
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is used.

    ``documents`` has the columns doc_id, sources (an array, in which null is a source of
    its own) and size (words); a null or empty array means the null source. Returns the
    documents with ``copies``, and a table (source, source_size, target).

    Patterns and sources are read by the driver, so they must be few, as names of crawls
    and collections are. Equal rows are used equally often. A document without words is
    used as often as others of its pattern, and takes nothing.
    """
    spark = documents.sparkSession
    members = F.array_sort(F.array_distinct("sources"))
    members = F.when(F.size(members) > 0, members).otherwise(F.array(F.lit(None).cast("string")))
    rows = runtime.store(
        documents.select(
            "doc_id",
            members.alias("pattern"),
            F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw"),
        ).withColumn("slot", F.pmod("draw", F.lit(SLOTS)).cast("int")),
        "mixing",
    )
    sums = rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    patterns = sorted(((tuple(r["pattern"]), r["size"]) for r in sums), key=str)
    sizes: dict = {}
    for sources, size in patterns:
        for s in sources:
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes, weights, most)
    taken = route([(frozenset(p), n) for p, n in patterns], {s: round(t) for s, t in targets.items()}, most)

    plan = spark.createDataFrame(
        [(list(p), n and x // n, n and x % n) for (p, n), x in zip(patterns, taken)],
        "pattern array<string>, whole long, rest long",
    )
    steps = rows.groupBy("pattern", "slot").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(_by_slot())
    cuts = (
        steps.select("pattern", "slot", so_far.alias("reached"))
        .join(F.broadcast(plan), "pattern")  # one row for each pattern
        .groupBy("pattern", "whole", "rest")
        .agg(
            F.coalesce(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("slot"))), F.lit(-1)).alias("cut"),
            F.coalesce(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("reached"))), F.lit(0)).alias("reached"),
        )
        .select("pattern", "whole", "cut", (F.col("rest") - F.col("reached")).alias("left"))
    )
    placed = rows.join(F.broadcast(cuts), "pattern")
    # One more document, the one that fits best, closes most of the gap that is left.
    miss = F.abs(F.col("size") - F.col("left"))
    last = (
        placed.where((F.col("slot") > F.col("cut")) & (miss < F.col("left")))
        .groupBy("pattern")
        .agg(F.min_by("draw", F.struct(miss, "draw")).alias("last"))
    )
    more = (F.col("slot") <= F.col("cut")) | F.coalesce(F.col("draw") == F.col("last"), F.lit(False))
    used = placed.join(F.broadcast(last), "pattern", "left").select(
        "doc_id", F.col("pattern").alias("sources"), "size", (F.col("whole") + more.cast("long")).alias("copies")
    )
    table = spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes],
        T.StructType().add("source", "string").add("source_size", "long").add("target", "double"),
    )
    return used, table


def _by_slot():
    from pyspark.sql import Window

    return Window.partitionBy("pattern").orderBy("slot")


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    sized = documents.select(
        "doc_id",
        F.array("source").alias("sources"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).alias("size"),
    )
    used, table = mix_sources(sized, weights=(5, 2, 1))
    source = F.col("sources")[0]
    return (
        used.withColumn("name", source)
        .join(F.broadcast(table), F.col("name").eqNullSafe(F.col("source")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
    )
