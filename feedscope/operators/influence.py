"""Influence in a network of links, where a link from an influential account weighs more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.runtime import cut_lineage

STEPS = 8  # between two checkpoints


def influence_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """account_id, influence and resharers of every account in the distinct ``links`` from
    ``source`` to ``target``.

    An account passes ``damping`` of its influence on in equal parts along its links. What
    is not passed on, by accounts without links all of it, is shared out evenly, so values
    sum to 1. As everyone has the same share of that, it only scales the result: each account
    starts with 1, and the total is divided by the sum over all at the end.

    Accounts that nobody links to keep their 1, and those that link to nobody pass nothing
    on. Only what lies between is followed step by step, until what still moves is less than
    ``tolerance`` of all. The driver sees that one figure.
    """
    degree = links.groupBy("source").agg(F.count("*").alias("n_links"))
    linked = links.select(F.col("target").alias("source")).distinct().withColumn("inner", F.lit(True))
    shares = cut_lineage(
        links.join(degree, "source").join(linked, "source", "left").select(
            "source", "target", (F.lit(damping) / F.col("n_links")).alias("share"), F.coalesce("inner", F.lit(False)).alias("inner")
        )
    )
    inner = shares.where("inner").select("source").distinct()
    outside = F.sum(F.when(F.col("inner"), 0.0).otherwise(F.col("share")))
    moving = shares.groupBy(F.col("target").alias("source")).agg((outside + 1).alias("moving")).join(inner, "source", "left_semi")
    state = cut_lineage(moving.withColumn("settled", F.lit(0.0)))
    # A link of each account to itself carries what has settled there from step to step.
    own = inner.select("source", F.col("source").alias("target"), F.lit(0.0).alias("share"), F.lit(1).alias("own"))
    paths = shares.where("inner").join(inner.select(F.col("source").alias("target")), "target", "left_semi")
    paths = cut_lineage(paths.select("source", "target", "share", F.lit(0).alias("own")).unionByName(own))
    while True:
        left, settled = state.agg(F.sum("moving"), F.sum("settled")).first()
        if not left or left <= tolerance * (1 - damping) * (left + settled):
            break
        for _ in range(STEPS):
            state = paths.join(state, "source").groupBy(F.col("target").alias("source")).agg(
                F.sum(F.col("share") * F.col("moving")).alias("moving"),
                F.sum(F.col("own") * (F.col("settled") + F.col("moving"))).alias("settled"),
            )
        state = cut_lineage(state)

    weights = state.select("source", (F.col("moving") + F.col("settled")).alias("weight"))
    received = F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))
    reshared = shares.join(weights, "source", "left").groupBy(F.col("target").alias("account_id")).agg(
        (received + 1).alias("weight"), F.count("*").alias("resharers")
    )
    others = shares.where("not inner").select(F.col("source").alias("account_id")).distinct()
    everyone = cut_lineage(reshared.unionByName(others.select("account_id", F.lit(1.0).alias("weight"), F.lit(0).cast("long").alias("resharers"))))
    total = everyone.agg(F.sum("weight")).first()[0] or 1.0
    return everyone.select("account_id", (F.col("weight") / total).alias("influence"), "resharers")
