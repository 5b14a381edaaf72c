"""Stable placement of rows on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size is prime.
The shards take turns, each claiming the next free slot of its order, until the table is
full. All shards so hold almost equally many slots, and when one is added or removed, few
keys move between the others. A key is placed by one look at its slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The place in ``shards`` of the shard that holds each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, and at least one and at most as many as slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every order visits all slots")
    position, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        position.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    table, free = [-1] * slots, slots
    while True:
        for k in range(len(shards)):
            while table[position[k]] >= 0:
                position[k] = (position[k] + step[k]) % slots
            table[position[k]] = k
            free -= 1
            if not free:
                return table


def place(rows: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with a column ``shard``, which replaces a column of that name.

    Equal keys share a shard, and a null key counts as a value. The lookup table has
    ``slots`` rows whatever the size of the data, so it is always broadcast. No row moves.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(fill_table(shards, slots))], "slot long, shard string"
    )
    kept = [rows[f"`{c}`"] for c in rows.columns if c.lower() != "shard"]
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    return (
        rows.select(F.struct(*kept).alias("row"), slot.alias("slot"))
        .join(F.broadcast(table), "slot")
        .select("row.*", "shard")
    )


def shard_names(n: int) -> list[str]:
    return [f"shard-{k:05d}" for k in range(n)]


def sharded_documents(spark: SparkSession, table_dir: str, n_shards: int = 256) -> DataFrame:
    """All documents with the training shard that each belongs to."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    return place(documents, F.col("doc_id"), shard_names(n_shards))
