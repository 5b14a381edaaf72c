"""Growing a topic's hashtag set from a seed.

Round by round, a hashtag joins the set when at least ``min_posts`` posts carry it
together with a member of the set, and those posts are at least ``min_share`` of all
posts carrying it. Each round is a pair of joins over the (post, hashtag) table; the
set itself stays a DataFrame and each round's state is checkpointed, so the plan does
not grow with the number of rounds and nothing but a row count reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.runtime import cut_lineage


def expand_hashtags(
    post_tags: DataFrame,
    seed: str = "#america",
    min_posts: int = 5,
    min_share: float = 0.2,
) -> DataFrame:
    """``post_tags`` holds distinct (post_id, hashtag) pairs. Returns one row per member:
    hashtag, round (0 for the seed) and support (co-occurring posts when it joined)."""
    spark = post_tags.sparkSession
    pairs = cut_lineage(post_tags.select("post_id", "hashtag").distinct())
    totals = cut_lineage(pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("total")))
    members = spark.createDataFrame(
        [(seed, 0, None)], "hashtag string, round int, support bigint"
    )
    members = cut_lineage(members)
    for i in count(1):  # the set only grows, so a round without news comes
        in_set = pairs.join(members.select("hashtag"), "hashtag", "left_semi").select("post_id").distinct()
        co = (
            pairs.join(in_set, "post_id", "left_semi")
            .join(members.select("hashtag"), "hashtag", "left_anti")
            .groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("support"))
        )
        joined = (
            co.join(totals, "hashtag")
            .filter(
                (F.col("support") >= min_posts)
                & (F.col("support") >= F.lit(min_share) * F.col("total"))
            )
            .select("hashtag", F.lit(i).alias("round"), "support")
        )
        joined = cut_lineage(joined)
        if joined.isEmpty():
            return members
        members = cut_lineage(members.unionByName(joined))
