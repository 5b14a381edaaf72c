"""Account snapshots: follower-lookup responses holding an array of accounts.

Array position is not identity: accounts are identified by their id. An observation
is one account element at one capture time. Stored files can repeat, counters can
fall or stay flat, and usernames can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.time import utc_date
from feedscope.runtime import broadcast_if_small

EDGE_SPACE = r"\A[\s\p{Z}]+|[\s\p{Z}]+\z"
METRICS = ("followers_count", "following_count", "tweet_count", "listed_count")


def snapshot_arrays(snapshots: DataFrame, followers: str = "followers_count",
                    tweets: str = "Tweet_count") -> DataFrame:
    """Per stored snapshot, arrays of usernames, follower and post counts in array order;
    null elements give null entries and null data null arrays."""
    return snapshots.select(
        F.col("data.username").alias("username"),
        F.col("data.public_metrics.followers_count").alias(followers),
        F.col("data.public_metrics.tweet_count").alias(tweets),
    )


def snapshot_metrics_sorted(snapshots: DataFrame) -> DataFrame:
    """Snapshot arrays ordered by the post-count array, then the follower array,
    element by element (a prefix sorts first)."""
    return snapshot_arrays(snapshots, followers="Followers").orderBy("Tweet_count", "Followers")


def snapshot_metrics_wide(snapshots: DataFrame, positions=((1, "1"), (2, "2"))) -> DataFrame:
    """One follower and post-count column pair per chosen 1-based array position."""
    cols = [F.col("data.username").alias("username")]
    for pos, label in positions:
        el = F.try_element_at("data", F.lit(pos))
        cols.append(el.getField("public_metrics").getField("followers_count").alias(f"Followers_{label}"))
        cols.append(el.getField("public_metrics").getField("tweet_count").alias(f"Tweet_count_{label}"))
    return snapshots.select(*cols)


def array_field(snapshots: DataFrame, path: str = "data.public_metrics.followers_count") -> DataFrame:
    """A nested field read through the account array: one array per snapshot.
    Field names resolve as Spark resolves them (case-insensitively by default)."""
    return snapshots.select("snapshot_file", F.col(path).alias("values"))


def elements(snapshots: DataFrame) -> DataFrame:
    """One row per account element of every stored snapshot (repeated files repeat)."""
    return snapshots.select(
        "snapshot_file", "captured_at", F.posexplode("data").alias("pos", "a")
    ).select(
        "snapshot_file",
        "captured_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.id").try_cast("bigint").alias("id"),
        F.col("a.username").alias("username"),
        F.col("a.name").alias("name"),
        *[F.col(f"a.public_metrics.{m}").alias(m) for m in METRICS],
    )


def unpivot_accounts(snapshots: DataFrame, width: int | None = None) -> DataFrame:
    """One row per account element. With ``width``, exactly positions 1..width of every
    snapshot instead: short arrays give all-null rows, elements beyond are left out."""
    if width is not None:
        positions = F.sequence(F.lit(1), F.lit(width))
        rows = snapshots.select("snapshot_file", "captured_at", "data",
                                F.explode(positions).alias("position"))
        el = F.try_element_at("data", F.col("position"))
        return rows.select(
            "snapshot_file", "captured_at", F.col("position").cast("int"),
            el.getField("username").alias("Username"),
            el.getField("public_metrics").getField("followers_count").alias("Followers"),
            el.getField("public_metrics").getField("tweet_count").alias("Tweet_count"),
        )
    return elements(snapshots).select(
        "snapshot_file",
        "captured_at",
        "position",
        F.col("username").alias("Username"),
        F.col("followers_count").alias("Followers"),
        F.col("tweet_count").alias("Tweet_count"),
    )


def account_leaderboard(snapshots: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` account elements by followers, then post count (a map-side top-k)."""
    return (
        unpivot_accounts(snapshots)
        .select("Username", "Followers", "Tweet_count")
        .orderBy(F.desc_nulls_last("Followers"), F.desc_nulls_last("Tweet_count"),
                 F.asc_nulls_last("Username"))
        .limit(n)
    )


_PAYLOAD = ("position", "username", "name") + METRICS


def observations(snapshots: DataFrame) -> DataFrame:
    """One observation per distinct (id, captured_at).

    A file stored twice counts once; if an id appears twice at one capture time, the
    element from the smallest snapshot_file, then the earliest position, wins. The
    choice is a ``min`` over a struct, so it combines map-side before the shuffle.
    """
    return first_observations(elements(snapshots).filter(F.col("id").isNotNull()))


def first_observations(rows: DataFrame) -> DataFrame:
    """Of account elements with an id, the one that counts for each (id, captured_at)."""
    best = F.min(F.struct("snapshot_file", *_PAYLOAD)).alias("b")
    return (
        rows.groupBy("id", "captured_at")
        .agg(best)
        .select("id", "captured_at", "b.snapshot_file", *[f"b.{c}" for c in _PAYLOAD])
    )


def landed_history(snapshots: DataFrame) -> DataFrame:
    """The account-history table: observations with their UTC capture date."""
    obs = observations(snapshots)
    return obs.select(
        "id", "captured_at", utc_date("captured_at").alias("capture_date"), "snapshot_file",
        "position", "username", "name", *METRICS,
    )


def account_growth(obs: DataFrame) -> DataFrame:
    """Change in post and follower counts since each id's previous observation.

    The window is partitioned by account id; an account's group is its own snapshot
    series, which grows with the lookup schedule, not with the feed.
    """
    w = Window.partitionBy("id").orderBy("captured_at")
    return obs.select(
        "id",
        "captured_at",
        F.col("username").alias("Username"),
        (F.col("tweet_count") - F.lag("tweet_count").over(w)).alias("tweet_delta"),
        (F.col("followers_count") - F.lag("followers_count").over(w)).alias("follower_delta"),
    )


def growth_history(rows: DataFrame) -> DataFrame:
    """The observation of each (id, captured_at) among account elements with an id, with what
    changed since the one before."""
    w = Window.partitionBy("id").orderBy("captured_at")
    changes = {new: F.col(c) - F.lag(c).over(w) for new, c in (("tweet_delta", "tweet_count"), ("follower_delta", "followers_count"))}
    return first_observations(rows).withColumns(changes)


def username_history(obs: DataFrame) -> DataFrame:
    """Runs of consecutive observations with the same username, as validity intervals."""
    w = Window.partitionBy("id").orderBy("captured_at")
    starts = obs.select(
        "id", "captured_at", "username",
        F.lag("username").over(w).alias("prev"),
        F.row_number().over(w).alias("rn"),
    ).filter((F.col("rn") == 1) | ~F.col("username").eqNullSafe(F.col("prev")))
    w2 = Window.partitionBy("id").orderBy("captured_at")
    return starts.select(
        "id",
        F.col("captured_at").alias("valid_from"),
        "username",
        F.lead("captured_at").over(w2).alias("valid_to"),
    )


def _per_account(growth: DataFrame) -> DataFrame:
    both = F.col("tweet_delta").isNotNull() & F.col("follower_delta").isNotNull()
    x = F.when(both, F.col("tweet_delta").cast("double"))
    y = F.when(both, F.col("follower_delta").cast("double"))
    return growth.groupBy("id").agg(
        F.max_by("Username", "captured_at").alias("Username"),
        F.count_if(both).alias("intervals"),
        F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
    )


def activity_follower_correlation(growth: DataFrame) -> DataFrame:
    """Pearson correlation (population form) of post and follower deltas per account;
    null below two intervals or when either delta is constant, never NaN."""
    acc = _per_account(growth)
    ok = (F.col("intervals") >= 2) & (F.col("var_x") > 0) & (F.col("var_y") > 0)
    corr = F.when(ok, F.col("cov") / F.sqrt(F.col("var_x") * F.col("var_y")))
    return acc.select("id", "Username", F.col("intervals").cast("bigint"), corr.alias("correlation"))


def follower_growth_regression(growth: DataFrame) -> DataFrame:
    """Least-squares line of follower delta on post delta per account."""
    acc = _per_account(growth)
    ok = (F.col("intervals") >= 2) & (F.col("var_x") > 0)
    slope = F.when(ok, F.col("cov") / F.col("var_x"))
    return acc.select(
        "id", F.col("intervals").cast("bigint"), slope.alias("slope"),
        F.when(ok, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
    )


def latest_elements(rows: DataFrame) -> DataFrame:
    """Of account elements with an id, the current one per id: the greatest captured_at, then
    smallest snapshot_file, then earliest position. A ``min`` over a struct led by the
    negated capture time keeps this a map-side-combinable aggregate."""
    key = F.struct((-F.unix_micros("captured_at")).alias("k"), "snapshot_file", *_PAYLOAD, "captured_at")
    return rows.groupBy("id").agg(F.min(key).alias("b")).select("b.snapshot_file", "b.captured_at", "id", *(f"b.{c}" for c in _PAYLOAD))


def latest_accounts(snapshots: DataFrame) -> DataFrame:
    """Current state per id."""
    latest = latest_elements(elements(snapshots).filter(F.col("id").isNotNull()))
    return latest.select("id", "username", "name", *METRICS, "captured_at")


def watch_names(watchlist: DataFrame) -> DataFrame:
    """Normalised watch names: trimmed, one leading '@' removed, lower-cased, non-empty."""
    name = F.lower(F.regexp_replace(F.regexp_replace("username", EDGE_SPACE, ""), r"\A@", ""))
    return watchlist.select(name.alias("watch_name"), "list_name").filter(F.col("watch_name") != "")


def lookup_accounts(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Observations (every stored element) whose lower-cased username is on the list."""
    names = watch_names(watchlist).select("watch_name").distinct()
    el = elements(snapshots).withColumn("watch_name", F.lower("username"))
    return el.join(names, "watch_name", "left_semi").select(
        "id", "username", "captured_at", "followers_count", "tweet_count"
    )


def watchlist_unmatched(watchlist: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Watch names matching no username in any snapshot, with their sorted lists."""
    seen = elements(snapshots).select(F.lower("username").alias("watch_name")).filter(
        F.col("watch_name").isNotNull()
    ).distinct()
    return (
        watch_names(watchlist)
        .join(seen, "watch_name", "left_anti")
        .groupBy("watch_name")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
        .select(F.col("watch_name").alias("username"), "lists")
    )


def follower_count_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of followers over the accounts' latest state."""
    pop = latest.filter(F.col("followers_count").isNotNull())
    q = F.percentile_approx("followers_count", [0.5, 0.9, 0.99], accuracy)
    return pop.agg(F.count(F.lit(1)).alias("accounts"), q.alias("q")).select(
        "accounts",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def top_authors(posts: DataFrame, latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` authors with most distinct posts, with their latest known username.
    The name lookup joins only the ``n`` leaders."""
    leaders = (
        posts.groupBy("author_id")
        .agg(F.count_distinct("post_id").alias("posts"))
        .orderBy(F.desc("posts"), F.asc("author_id"))
        .limit(n)
    )
    names = latest.select(F.col("id").alias("author_id"), "username")
    return leaders.join(names, "author_id", "left").select("author_id", "posts", "username")


def author_activity_vs_growth(posts: DataFrame, obs: DataFrame) -> DataFrame:
    """Per watched account and UTC day with an observation: distinct posts created that
    day, followers at the day's latest observation and the change since the closest
    earlier observed day."""
    from feedscope.functions.time import iso_instant

    days = (
        obs.withColumn("day", utc_date("captured_at"))
        .groupBy("id", "day")
        .agg(F.max_by("followers_count", "captured_at").alias("followers"))
    )
    w = Window.partitionBy("id").orderBy("day")
    days = days.withColumn("follower_change", F.col("followers") - F.lag("followers").over(w))
    ids = broadcast_if_small(obs.select(F.col("id").alias("author_id")).distinct())
    daily_posts = (
        posts.join(ids, "author_id", "left_semi")
        .select(
            F.col("author_id").alias("id"),
            utc_date(iso_instant("data.created_at")).alias("day"),
            "post_id",
        )
        .filter(F.col("day").isNotNull())
        .groupBy("id", "day")
        .agg(F.count_distinct("post_id").alias("posts"))
    )
    return days.join(daily_posts, ["id", "day"], "left").select(
        "id", "day", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        "followers", "follower_change",
    )
