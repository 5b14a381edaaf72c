"""Bursts of activity, and the follower counts before and after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.time import iso_instant, utc_hour
from feedscope.operators.posts import earliest_rows

GAP_SECONDS = 30 * 60


def _joined(spans: DataFrame, keys: list[str], gap_micros: int) -> DataFrame:
    """Spans (start, end, posts) of the same ``keys`` that are at most a gap apart, as one."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    # No span reaches into the next one, so the one before ends last.
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    opens = F.when(apart <= gap_micros, 0).otherwise(1)
    numbered = spans.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("posts").alias("posts")
    ).drop("session")


def sessions(moments: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """author_id, start, end and posts of each burst of ``moments`` (author_id, created_at).

    The posts of each hour are joined first, so that a busy author is spread over tasks.
    What is left of an hour is then joined with its neighbours.
    """
    spans = moments.select("author_id", F.col("created_at").alias("start"), F.col("created_at").alias("end"), F.lit(1).cast("long").alias("posts"))
    by_hour = _joined(spans.withColumn("hour", utc_hour("start")), ["author_id", "hour"], gap_seconds * 1_000_000)
    return _joined(by_hour.drop("hour"), ["author_id"], gap_seconds * 1_000_000)


def followers_around(spans: DataFrame, obs: DataFrame) -> DataFrame:
    """``spans`` (author_id, start, end, posts) with the followers at the author's last
    observation up to the start, and at the first one after the end.

    Both are laid out on one time line for each author, along which counts are carried."""
    counted = obs.filter(F.col("followers_count").isNotNull()).select(
        F.col("id").alias("author_id"), F.col("captured_at").alias("at"), F.lit(0).alias("kind"), F.col("followers_count").alias("seen")
    )
    span = F.struct("start", "end", "posts").alias("span")
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("kind")), F.struct(F.col("end").alias("at"), F.lit(2).alias("kind"))))
    marks = spans.select("author_id", span, ends.alias("mark")).select("author_id", "span", "mark.*")
    # At the same moment an observation comes first: it is before a start, and not after an end.
    forth = Window.partitionBy("author_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("author_id").orderBy(F.desc("at"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    line = counted.unionByName(marks, allowMissingColumns=True).select(
        "author_id", "span", "kind", F.last("seen", ignorenulls=True).over(forth).alias("before"), F.last("seen", ignorenulls=True).over(back).alias("after")
    )
    return line.filter("kind > 0").groupBy("author_id", "span").agg(
        F.max(F.when(F.col("kind") == 1, F.col("before"))).alias("followers_before"),
        F.max(F.when(F.col("kind") == 2, F.col("after"))).alias("followers_after"),
    ).select("author_id", "span.*", "followers_before", "followers_after")


def posting_sessions(posts: DataFrame, obs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Each author's posts in bursts: a post belongs to the burst of the post before it when
    it was created at most ``gap_seconds`` later. Authors who were never observed keep their
    bursts, without follower counts."""
    kept = earliest_rows(posts.select("*", F.col("data.created_at").alias("created")), ["author_id", "created"])
    moments = kept.select("author_id", iso_instant("created").alias("created_at")).filter("created_at is not null")
    return followers_around(sessions(moments, gap_seconds), obs).select(
        "author_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "posts",
        "followers_before", "followers_after", (F.col("followers_after") - F.col("followers_before")).alias("follower_change"),
    )
