"""Posts next to the follower counts of their authors, and who reshares whom.

An account's observations are gathered into one array with an entry for each day, so posts
meet them in a plain join on the author, a post looks at its own day only, and a busy
author's posts can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.text import retweet_source_list
from feedscope.functions.time import iso_instant, utc_date
from feedscope.operators.accounts import elements, latest_accounts
from feedscope.operators.posts import earliest_rows


def _day(at: Column | str) -> Column:
    return F.unix_date(utc_date(at))


def _by_day(obs: DataFrame, *values: str) -> DataFrame:
    """author_id and ``days`` of each observed account: an entry for each UTC day, from the one
    before its first observation to the one after its last. An entry has what was ``seen`` that
    day, in order, and the observations next to the day, ``before`` and ``after`` it."""
    days = obs.filter(F.col("captured_at").isNotNull()).groupBy("id", _day("captured_at").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("captured_at", *values))).alias("seen")
    )
    w = Window.partitionBy("id").orderBy("day")
    days = days.select(
        "id", "day", "seen",
        F.lag("day").over(w).alias("last_day"), F.element_at(F.lag("seen").over(w), -1).alias("before"),
        F.lead("day").over(w).alias("next_day"), F.get(F.lead("seen").over(w), F.lit(0)).alias("after"),
    )
    # Each observed day also stands for the days up to the next one.
    start = F.when(F.col("last_day").isNull(), F.col("day") - 1).otherwise(F.col("day"))
    end = F.coalesce(F.col("next_day") - 1, F.col("day") + 1)
    entries = days.withColumn("at", F.explode(F.sequence(start, end)))
    entry = F.struct(
        F.col("at").alias("day"),
        F.when(F.col("at") > F.col("day"), F.element_at("seen", -1)).otherwise(F.col("before")).alias("before"),
        F.when(F.col("at") == F.col("day"), F.col("seen")).alias("seen"),
        F.when(F.col("at") < F.col("day"), F.get("seen", F.lit(0))).otherwise(F.col("after")).alias("after"),
    )
    return entries.groupBy(F.col("id").alias("author_id")).agg(F.array_sort(F.collect_list(entry)).alias("days"))


def _entry(at: str) -> Column:
    """The entry of ``days`` for the day of a moment, which may lie outside them."""
    n = _day(at) - F.get("days", F.lit(0))["day"]
    return F.get("days", F.greatest(F.lit(0), F.least(n, F.size("days") - 1)))


def followers_around_posts(posts: DataFrame, obs: DataFrame) -> DataFrame:
    """The author's follower count at the last observation up to each post's creation and at
    the first one after it, however far away; null where there is none."""
    created = posts.select(
        "post_id", "captured_at", "source_file", "line_no", "author_id", F.col("data.created_at").alias("created")
    )
    kept = earliest_rows(created, ["author_id", "created"]).select(
        "post_id", "author_id", iso_instant("created").alias("created_at")
    )
    until = F.filter("day.seen", lambda o: o["captured_at"] <= F.col("created_at"))
    later = F.filter("day.seen", lambda o: o["captured_at"] > F.col("created_at"))
    return (
        kept.filter(F.col("created_at").isNotNull())
        .join(_by_day(obs.filter(F.col("followers_count").isNotNull()), "followers_count"), "author_id")
        .select("post_id", "author_id", "created_at", _entry("created_at").alias("day"))
        .select(
            "post_id", "author_id", "created_at",
            F.coalesce(F.try_element_at(until, F.lit(-1)), "day.before")["followers_count"].alias("followers_before"),
            F.coalesce(F.get(later, F.lit(0)), "day.after")["followers_count"].alias("followers_after"),
        )
        .withColumn("change", F.col("followers_after") - F.col("followers_before"))
    )


def follower_growth_by_language(posts: DataFrame, obs: DataFrame) -> DataFrame:
    """Mean follower change over the intervals between observations in which an account
    posted in a language; each interval counts once per language."""
    w = Window.partitionBy("id").orderBy("captured_at")
    change = F.col("followers_count") - F.lag("followers_count").over(w)
    ends = obs.select("id", "captured_at", F.when(F.lag("captured_at").over(w).isNotNull(), change).alias("change"))
    created = posts.select("post_id", "author_id", F.col("data.lang").alias("lang"),
                           iso_instant("data.created_at").alias("created"))
    # The first observation from a post on ends the interval that the post lies in.
    later = F.filter("day.seen", lambda o: o["captured_at"] >= F.col("created"))
    rows = (
        created.filter(F.col("created").isNotNull())
        .join(_by_day(ends, "change"), "author_id")
        .select("lang", "post_id", "author_id", "created", _entry("created").alias("day"))
        .select("lang", "post_id", "author_id", F.coalesce(F.get(later, F.lit(0)), "day.after").alias("interval"))
        .select("lang", "post_id", "author_id", F.col("interval.captured_at").alias("end"), "interval.change")
        .filter(F.col("change").isNotNull())
    )
    by_interval = rows.groupBy("lang", "author_id", "end").agg(F.first("change").alias("change"))
    growth = by_interval.groupBy("lang").agg(
        F.count_distinct("author_id").alias("accounts"),
        F.count(F.lit(1)).alias("intervals"),
        F.avg("change").alias("mean_follower_change"),
    )
    counts = rows.groupBy(F.col("lang").alias("posted_in")).agg(F.count_distinct("post_id").alias("posts"))
    return growth.join(counts, F.col("lang").eqNullSafe(F.col("posted_in"))).select(
        "lang", "posts", "accounts", "intervals", "mean_follower_change"
    )


def _reshares(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each post in which an author reshares a watched account, under any handle that the
    account has had."""
    handles = elements(snapshots).select(F.col("id").alias("account_id"), F.lower("username").alias("handle")).filter(
        F.col("account_id").isNotNull() & F.col("handle").isNotNull()
    ).distinct()
    reshares = posts.select(
        "post_id", F.col("author_id").alias("resharer_id"), F.explode(retweet_source_list("data.text")).alias("source")
    ).withColumn("handle", F.lower("source"))
    return reshares.join(handles, "handle").select("post_id", "resharer_id", "account_id")


def handle_reshare_network(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct posts in which an author reshares a watched account."""
    pairs = _reshares(posts, snapshots).groupBy("account_id", "resharer_id").agg(F.count_distinct("post_id").alias("reshares"))
    names = latest_accounts(snapshots).select(F.col("id").alias("account_id"), "username")
    return pairs.join(names, "account_id").select("account_id", "username", "resharer_id", "reshares")


def reshare_links(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Who reshares whom: distinct links from the ``source`` that reshares to the ``target``;
    reshares of one's own posts are left out."""
    links = _reshares(posts, snapshots).select(F.col("resharer_id").alias("source"), F.col("account_id").alias("target"))
    return links.filter("source != target").distinct()
