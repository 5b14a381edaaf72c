"""Does activity bring followers? Jobs over follower-lookup snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import utc_date
from feedscope.operators import accounts, followers, sessions
from feedscope.operators.buckets import merge_buckets, read_buckets
from feedscope.operators.influence import influence_rank
from feedscope.operators.panel import activity_effect
from feedscope.operators.stored import append_new_keys
from feedscope.runtime import job_dir
from feedscope.sources.tables import read_table


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def snapshot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.snapshot_arrays(_snaps(spark, data_dir))


def snapshot_metrics_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.snapshot_metrics_sorted(_snaps(spark, data_dir))


def snapshot_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.snapshot_metrics_wide(_snaps(spark, data_dir))


def snapshot_array_fields(spark: SparkSession, data_dir: str,
                          path: str = "data.public_metrics.followers_count") -> DataFrame:
    return accounts.array_field(_snaps(spark, data_dir), path)


def unpivot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.unpivot_accounts(_snaps(spark, data_dir))


def account_leaderboard(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return accounts.account_leaderboard(_snaps(spark, data_dir), n)


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.lookup_accounts(_snaps(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def watchlist_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.watchlist_unmatched(read_table(spark, data_dir, "watchlist"), _snaps(spark, data_dir))


def account_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_growth(accounts.observations(_snaps(spark, data_dir)))


def account_username_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.username_history(accounts.observations(_snaps(spark, data_dir)))


def activity_follower_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.activity_follower_correlation(account_growth(spark, data_dir))


def follower_growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.follower_growth_regression(account_growth(spark, data_dir))


def activity_effect_on_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether posting more brings followers, over all watched accounts together."""
    return activity_effect(accounts.observations(_snaps(spark, data_dir)))


def follower_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.follower_count_quantiles(accounts.latest_accounts(_snaps(spark, data_dir)))


def top_authors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return accounts.top_authors(
        read_table(spark, data_dir, "posts"), accounts.latest_accounts(_snaps(spark, data_dir)), n
    )


def author_activity_vs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.author_activity_vs_growth(
        read_table(spark, data_dir, "posts"), accounts.observations(_snaps(spark, data_dir))
    )


def land_account_snapshots(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Append the account history, partitioned by capture date: one row per account id
    and capture time. Rows already stored are skipped, so a rerun adds nothing."""
    root = history_dir or job_dir(spark, "account_history")
    snapshots = _snaps(spark, data_dir)
    dates = snapshots.select(utc_date("captured_at").alias("capture_date"))
    stored = append_new_keys(accounts.landed_history(snapshots), root, ["id", "captured_at"], "capture_date", dates)
    return stored.select(
        "id", "captured_at", "capture_date", "snapshot_file", "position", "username", "name",
        *accounts.METRICS,
    )


def follower_leaderboard_report(spark: SparkSession, data_dir: str, n: int = 100,
                                history_dir: str | None = None) -> DataFrame:
    """Land the account history, then the ``n`` largest observations by followers."""
    history = land_account_snapshots(spark, data_dir, history_dir)
    return (
        history.select(
            F.col("username").alias("Username"),
            F.col("followers_count").alias("Followers"),
            F.col("tweet_count").alias("Tweet_count"),
            "captured_at",
        )
        .orderBy(F.desc_nulls_last("Followers"), F.desc_nulls_last("Tweet_count"),
                 F.asc_nulls_last("Username"), F.asc("captured_at"))
        .limit(n)
    )


def merge_latest_account_metrics(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert every account observation into a current-state table keyed by id; an
    observation captured earlier never replaces a newer one. Only buckets with accounts of
    the snapshots are written again."""
    root = table_dir or job_dir(spark, "account_current")
    updates = accounts.elements(_snaps(spark, data_dir)).filter(F.col("id").isNotNull())
    merge_buckets(root, updates, "id", accounts.latest_elements)
    return read_buckets(spark, root, updates.schema).select("id", "username", "name", *accounts.METRICS, "captured_at")


def followers_around_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower counts of watched authors before and after each of their posts."""
    return followers.followers_around_posts(
        read_table(spark, data_dir, "posts"), accounts.observations(_snaps(spark, data_dir))
    )


def follower_growth_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower change of watched accounts by the languages they post in."""
    return followers.follower_growth_by_language(
        read_table(spark, data_dir, "posts"), accounts.observations(_snaps(spark, data_dir))
    )


def handle_reshare_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which authors reshare each watched account, and how often."""
    return followers.handle_reshare_network(read_table(spark, data_dir, "posts"), _snaps(spark, data_dir))


def posting_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """Bursts of posts by each author, with the follower counts before and after."""
    return sessions.posting_sessions(
        read_table(spark, data_dir, "posts"), accounts.observations(_snaps(spark, data_dir)), gap_seconds
    )


def reshare_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by their influence in the reshare network, in which a reshare by an
    influential account weighs more."""
    return influence_rank(followers.reshare_links(read_table(spark, data_dir, "posts"), _snaps(spark, data_dir)))


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
_ELEMENTS = """
  el AS (SELECT snapshot_file, captured_at, CAST(generate_subscripts(data, 1) AS INTEGER) AS position,
                unnest(data) AS a FROM snapshots),
  e AS (SELECT snapshot_file, captured_at, position, TRY_CAST(a.id AS BIGINT) AS id, a.username AS username,
               a.name AS name, a.public_metrics.followers_count AS followers_count,
               a.public_metrics.following_count AS following_count,
               a.public_metrics.tweet_count AS tweet_count, a.public_metrics.listed_count AS listed_count
        FROM el)"""
_OBSERVATIONS = _ELEMENTS + """,
  o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, captured_at
                                                    ORDER BY snapshot_file, position) AS rn
                       FROM e WHERE id IS NOT NULL) WHERE rn = 1),
  g AS (SELECT id, captured_at, username AS Username,
               tweet_count - lag(tweet_count) OVER (PARTITION BY id ORDER BY captured_at) AS tweet_delta,
               followers_count - lag(followers_count) OVER (PARTITION BY id ORDER BY captured_at) AS follower_delta
        FROM o)"""

SNAPSHOT_METRICS_SQL = """
SELECT list_transform(data, lambda x: x.username) AS username,
       list_transform(data, lambda x: x.public_metrics.followers_count) AS followers_count,
       list_transform(data, lambda x: x.public_metrics.tweet_count) AS Tweet_count
FROM snapshots
"""

SNAPSHOT_METRICS_SORTED_SQL = """
SELECT list_transform(data, lambda x: x.username) AS username,
       list_transform(data, lambda x: x.public_metrics.followers_count) AS Followers,
       list_transform(data, lambda x: x.public_metrics.tweet_count) AS Tweet_count
FROM snapshots
"""

SNAPSHOT_METRICS_WIDE_SQL = """
SELECT list_transform(data, lambda x: x.username) AS username,
       data[1].public_metrics.followers_count AS Followers_1, data[1].public_metrics.tweet_count AS Tweet_count_1,
       data[2].public_metrics.followers_count AS Followers_2, data[2].public_metrics.tweet_count AS Tweet_count_2
FROM snapshots
"""

SNAPSHOT_ARRAY_FIELDS_SQL = """
SELECT snapshot_file, list_transform(data, lambda x: x.public_metrics.followers_count) AS "values" FROM snapshots
"""

UNPIVOT_ACCOUNTS_SQL = f"""
WITH {_ELEMENTS}
SELECT snapshot_file, captured_at, position, username AS Username, followers_count AS Followers,
       tweet_count AS Tweet_count FROM e
"""

ACCOUNT_LEADERBOARD_SQL = f"""
WITH {_ELEMENTS}
SELECT username AS Username, followers_count AS Followers, tweet_count AS Tweet_count FROM e
ORDER BY Followers DESC NULLS LAST, Tweet_count DESC NULLS LAST, Username ASC NULLS LAST LIMIT 100
"""

_WATCH = r"""
  w AS (SELECT lower(regexp_replace(regexp_replace(username, '^\s+|\s+$', '', 'g'), '^@', '')) AS watch_name,
               list_name FROM watchlist)"""

LOOKUP_ACCOUNTS_SQL = f"""
WITH {_ELEMENTS}, {_WATCH}
SELECT id, username, captured_at, followers_count, tweet_count FROM e
WHERE lower(username) IN (SELECT watch_name FROM w WHERE watch_name <> '')
"""

WATCHLIST_UNMATCHED_SQL = f"""
WITH {_ELEMENTS}, {_WATCH}
SELECT watch_name AS username, list_sort(list_distinct(list(list_name))) AS lists FROM w
WHERE watch_name <> '' AND watch_name NOT IN (SELECT lower(username) FROM e WHERE username IS NOT NULL)
GROUP BY 1
"""

ACCOUNT_GROWTH_SQL = f"WITH {_OBSERVATIONS} SELECT * FROM g"

ACCOUNT_USERNAME_HISTORY_SQL = f"""
WITH {_OBSERVATIONS},
  s AS (SELECT id, captured_at, username,
               lag(username) OVER (PARTITION BY id ORDER BY captured_at) AS prev,
               row_number() OVER (PARTITION BY id ORDER BY captured_at) AS rn FROM o),
  r AS (SELECT id, captured_at, username FROM s WHERE rn = 1 OR prev IS DISTINCT FROM username)
SELECT id, captured_at AS valid_from, username,
       lead(captured_at) OVER (PARTITION BY id ORDER BY captured_at) AS valid_to FROM r
"""

ACTIVITY_FOLLOWER_CORRELATION_SQL = f"""
WITH {_OBSERVATIONS},
  a AS (SELECT id, arg_max(Username, captured_at) AS Username,
               count(*) FILTER (WHERE tweet_delta IS NOT NULL AND follower_delta IS NOT NULL) AS intervals,
               covar_pop(tweet_delta, follower_delta) FILTER (WHERE tweet_delta IS NOT NULL AND follower_delta IS NOT NULL) AS c,
               var_pop(tweet_delta) FILTER (WHERE tweet_delta IS NOT NULL AND follower_delta IS NOT NULL) AS vx,
               var_pop(follower_delta) FILTER (WHERE tweet_delta IS NOT NULL AND follower_delta IS NOT NULL) AS vy
        FROM g GROUP BY id)
SELECT id, Username, intervals,
       CASE WHEN intervals >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS correlation FROM a
"""

FOLLOWER_GROWTH_REGRESSION_SQL = f"""
WITH {_OBSERVATIONS},
  i AS (SELECT * FROM g WHERE tweet_delta IS NOT NULL AND follower_delta IS NOT NULL),
  a AS (SELECT id, count(*) AS intervals, covar_pop(tweet_delta, follower_delta) AS c,
               var_pop(tweet_delta) AS vx, avg(tweet_delta) AS mx, avg(follower_delta) AS my FROM i GROUP BY id),
  ids AS (SELECT DISTINCT id FROM g)
SELECT ids.id, coalesce(a.intervals, 0) AS intervals,
       CASE WHEN a.intervals >= 2 AND a.vx > 0 THEN a.c / a.vx END AS slope,
       CASE WHEN a.intervals >= 2 AND a.vx > 0 THEN a.my - (a.c / a.vx) * a.mx END AS intercept
FROM ids LEFT JOIN a USING (id)
"""

MERGE_LATEST_ACCOUNT_METRICS_SQL = f"""
WITH {_ELEMENTS},
  r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, snapshot_file, position) AS rn
        FROM e WHERE id IS NOT NULL)
SELECT id, username, name, followers_count, following_count, tweet_count, listed_count, captured_at
FROM r WHERE rn = 1
"""

TOP_AUTHORS_SQL = f"""
WITH {_ELEMENTS},
  r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, snapshot_file, position) AS rn
        FROM e WHERE id IS NOT NULL),
  t AS (SELECT author_id, count(DISTINCT post_id) AS posts FROM posts GROUP BY 1
        ORDER BY posts DESC, author_id LIMIT 20)
SELECT t.author_id, t.posts, r.username FROM t LEFT JOIN r ON r.id = t.author_id AND r.rn = 1
"""

AUTHOR_ACTIVITY_VS_GROWTH_SQL = f"""
WITH {_OBSERVATIONS},
  d AS (SELECT id, CAST(timezone('UTC', captured_at) AS DATE) AS day,
               arg_max(followers_count, captured_at) AS followers FROM o GROUP BY 1, 2),
  dd AS (SELECT *, followers - lag(followers) OVER (PARTITION BY id ORDER BY day) AS follower_change FROM d),
  p AS (SELECT author_id AS id, CAST(timezone('UTC', TRY_CAST(data.created_at AS TIMESTAMPTZ)) AS DATE) AS day,
               count(DISTINCT post_id) AS posts
        FROM posts WHERE TRY_CAST(data.created_at AS TIMESTAMPTZ) IS NOT NULL GROUP BY 1, 2)
SELECT dd.id, dd.day, coalesce(p.posts, 0) AS posts, dd.followers, dd.follower_change
FROM dd LEFT JOIN p ON p.id = dd.id AND p.day = dd.day
"""

LAND_ACCOUNT_SNAPSHOTS_SQL = f"""
WITH {_ELEMENTS},
  r AS (SELECT *, row_number() OVER (PARTITION BY id, captured_at ORDER BY snapshot_file, position) AS rn
        FROM e WHERE id IS NOT NULL)
SELECT id, captured_at, CAST(timezone('UTC', captured_at) AS DATE) AS capture_date, snapshot_file, position,
       username, name, followers_count, following_count, tweet_count, listed_count
FROM r WHERE rn = 1
"""

FOLLOWER_LEADERBOARD_REPORT_SQL = f"""
WITH {_ELEMENTS},
  r AS (SELECT *, row_number() OVER (PARTITION BY id, captured_at ORDER BY snapshot_file, position) AS rn
        FROM e WHERE id IS NOT NULL)
SELECT username AS Username, followers_count AS Followers, tweet_count AS Tweet_count, captured_at
FROM r WHERE rn = 1
ORDER BY Followers DESC NULLS LAST, Tweet_count DESC NULLS LAST, Username ASC NULLS LAST, captured_at LIMIT 100
"""

_CREATED = "timezone('UTC', TRY_CAST(data.created_at AS TIMESTAMPTZ))"

FOLLOWERS_AROUND_POSTS_SQL = f"""
WITH {_OBSERVATIONS},
  s AS (SELECT id, timezone('UTC', captured_at) AS seen, followers_count FROM o WHERE followers_count IS NOT NULL),
  p AS (SELECT post_id, author_id, {_CREATED} AS created, TRY_CAST(data.created_at AS TIMESTAMPTZ) AS created_at,
               row_number() OVER (PARTITION BY post_id ORDER BY captured_at, source_file, line_no) AS nth FROM posts)
SELECT post_id, author_id, any_value(created_at) AS created_at,
       arg_max(followers_count, seen) FILTER (WHERE seen <= created) AS followers_before,
       arg_min(followers_count, seen) FILTER (WHERE seen > created) AS followers_after,
       followers_after - followers_before AS change
FROM p JOIN s ON id = author_id WHERE nth = 1 AND created IS NOT NULL GROUP BY post_id, author_id
"""

POSTING_SESSIONS_SQL = f"""
WITH {_OBSERVATIONS},
  s AS (SELECT id, timezone('UTC', captured_at) AS seen, followers_count FROM o WHERE followers_count IS NOT NULL),
  p AS (SELECT author_id, {_CREATED} AS created,
               row_number() OVER (PARTITION BY post_id ORDER BY captured_at, source_file, line_no) AS nth FROM posts),
  q AS (SELECT author_id, created, created - lag(created) OVER (PARTITION BY author_id ORDER BY created) <= INTERVAL 30 MINUTE AS goes_on
        FROM p WHERE nth = 1 AND created IS NOT NULL),
  r AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER
               (PARTITION BY author_id ORDER BY created ROWS UNBOUNDED PRECEDING) AS n FROM q),
  b AS (SELECT author_id, min(created) AS a, max(created) AS z, count(*) AS posts FROM r GROUP BY author_id, n)
SELECT author_id, timezone('UTC', a) AS session_start, timezone('UTC', z) AS session_end, any_value(posts) AS posts,
       arg_max(followers_count, seen) FILTER (WHERE seen <= a) AS followers_before,
       arg_min(followers_count, seen) FILTER (WHERE seen > z) AS followers_after,
       followers_after - followers_before AS follower_change
FROM b LEFT JOIN s ON id = author_id GROUP BY author_id, a, z
"""

FOLLOWER_GROWTH_BY_LANGUAGE_SQL = f"""
WITH {_OBSERVATIONS},
  i AS (SELECT id, timezone('UTC', captured_at) AS seen, followers_count - lag(followers_count) OVER w AS change,
               lag(timezone('UTC', captured_at)) OVER w AS before FROM o WINDOW w AS (PARTITION BY id ORDER BY captured_at)),
  r AS (SELECT data.lang AS lang, post_id, id, seen, change FROM posts
        JOIN i ON id = author_id AND {_CREATED} > before AND {_CREATED} <= seen WHERE change IS NOT NULL),
  m AS (SELECT lang, count(DISTINCT id) AS accounts, count(*) AS intervals, avg(change) AS mean_follower_change
        FROM (SELECT DISTINCT lang, id, seen, change FROM r) GROUP BY lang)
SELECT m.lang, (SELECT count(DISTINCT post_id) FROM r WHERE r.lang IS NOT DISTINCT FROM m.lang) AS posts,
       accounts, intervals, mean_follower_change
FROM m
"""

HANDLE_RESHARE_NETWORK_SQL = rf"""
WITH {_ELEMENTS},
  h AS (SELECT DISTINCT id, lower(username) AS handle FROM e WHERE id IS NOT NULL),
  r AS (SELECT post_id, author_id,
               lower(regexp_extract(data.text, '^[ \t\n\x0B\f\r]*RT @([A-Za-z0-9_]+):', 1)) AS handle FROM posts),
  n AS (SELECT id, username, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, snapshot_file, position) AS nth
        FROM e)
SELECT h.id AS account_id, n.username, author_id AS resharer_id, count(DISTINCT post_id) AS reshares
FROM r JOIN h USING (handle) JOIN n ON n.id = h.id AND nth = 1 GROUP BY ALL
"""
