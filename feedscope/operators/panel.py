"""The effect of posting on follower growth, apart from what is usual for an account or a day."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.time import utc_date
from feedscope.runtime import cut_lineage

PRECISION = 1e-13  # of the constants of days, against where the solution starts
NOTHING = 1e-18  # squares that are left below this share of all are rounding errors


def growth_intervals(obs: DataFrame) -> DataFrame:
    """id, day, x (new posts) and y (new followers for each one before) of each interval between
    observations that has both and began with followers."""
    w = Window.partitionBy("id").orderBy("captured_at")
    followers, before = F.col("followers_count"), F.lag("followers_count").over(w)
    return obs.select(
        "id",
        utc_date("captured_at").alias("day"),
        (F.col("tweet_count") - F.lag("tweet_count").over(w)).cast("double").alias("x"),
        F.when(before > 0, (followers - before) / before).alias("y"),
    ).filter("x is not null and y is not null")


def _value(values: np.ndarray) -> Callable[[Column], Column]:
    """The value of a day, given by the day's number."""
    listed = F.array(*[F.lit(float(v)) for v in values])
    return lambda day: F.get(listed, day)


def _without_usual(accounts: DataFrame, x: Callable, y: Callable) -> DataFrame:
    """day, x and y of each interval, less the account's mean of each."""

    def mean(of: Callable) -> Column:
        return F.aggregate("seen", F.lit(0.0), lambda total, s: total + of(s)) / F.size("seen")

    rows = accounts.select("seen", mean(x).alias("mean_x"), mean(y).alias("mean_y"))
    rows = rows.select(F.explode("seen").alias("s"), "mean_x", "mean_y")
    return rows.select("s.day", (x(F.col("s")) - F.col("mean_x")).alias("x"), (y(F.col("s")) - F.col("mean_y")).alias("y"))


def _sums_by_day(rows: DataFrame, n_days: int) -> np.ndarray:
    sums = np.zeros((n_days, 2))
    for day, x, y in rows.groupBy("day").agg(F.sum("x"), F.sum("y")).collect():
        sums[day] = x, y
    return sums


def _day_constants(accounts: DataFrame, sizes: np.ndarray) -> np.ndarray:
    """The constant of each day for x and for y, next to a constant for each account.

    Conjugate gradients: each step is one pass over the accounts, which returns two sums for
    each day. There are at most as many steps as days, and few when most accounts are
    observed on most days.
    """
    left = _sums_by_day(_without_usual(accounts, lambda s: s["x"], lambda s: s["y"]), len(sizes))
    found = np.zeros_like(left)
    ahead = left / sizes
    weight = start = (left * ahead).sum(axis=0)
    for _ in range(2 * len(sizes)):
        if (weight <= PRECISION**2 * start).all():
            break
        of_x, of_y = _value(ahead[:, 0]), _value(ahead[:, 1])
        moved = _sums_by_day(_without_usual(accounts, lambda s: of_x(s["day"]), lambda s: of_y(s["day"])), len(sizes))
        bend = (ahead * moved).sum(axis=0)
        step = np.divide(weight, bend, out=np.zeros(2), where=(bend > 0) & (weight > PRECISION**2 * start))
        found += step * ahead
        left -= step * moved
        now = (left * left / sizes).sum(axis=0)
        ahead = left / sizes + np.divide(now, weight, out=np.zeros(2), where=weight > 0) * ahead
        weight = now
    return found


def activity_effect(obs: DataFrame) -> DataFrame:
    """One row: accounts, intervals, effect and explained.

    ``effect`` is the relative follower growth that comes with one more post, by least squares
    over all intervals, with a constant for each account and one for each UTC day.
    ``explained`` is the share of what those constants leave open that posting accounts for.
    Both are null where the constants tell every number of posts; ``explained`` also where
    they tell all growth.

    Each account's intervals are kept together, and its constant is worked out in place. The
    driver holds a few numbers for each calendar day, and none for accounts or intervals.
    """
    intervals = cut_lineage(growth_intervals(obs))
    squares = [F.sum(F.col(c) * F.col(c)).alias(c) for c in ("x", "y")]
    by_day = intervals.groupBy("day").agg(F.count("*").alias("n"), *squares).orderBy("day").collect()
    result = "accounts long, intervals long, effect double, explained double"
    if not by_day:
        return obs.sparkSession.createDataFrame([(0, 0, None, None)], result)
    numbers = obs.sparkSession.createDataFrame([(r.day, k) for k, r in enumerate(by_day)], "day date, number int")
    accounts = cut_lineage(
        intervals.join(F.broadcast(numbers), "day").groupBy("id").agg(
            F.collect_list(F.struct(F.col("number").alias("day"), "x", "y")).alias("seen")
        )
    )
    constants = _day_constants(accounts, np.array([[r.n] for r in by_day], float))
    of_x, of_y = _value(constants[:, 0]), _value(constants[:, 1])
    left = _without_usual(accounts, lambda s: s["x"] - of_x(s["day"]), lambda s: s["y"] - of_y(s["day"]))
    posts_open = F.col("xx") > NOTHING * sum(r.x for r in by_day)
    growth_open = F.col("yy") > NOTHING * sum(r.y for r in by_day)
    return left.agg(*[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in ("xx", "xy", "yy")]).select(
        F.lit(accounts.count()).cast("long").alias("accounts"),
        F.lit(sum(r.n for r in by_day)).cast("long").alias("intervals"),
        F.when(posts_open, F.col("xy") / F.col("xx")).alias("effect"),
        F.when(posts_open & growth_open, F.least(F.lit(1.0), F.col("xy") / F.col("xx") * F.col("xy") / F.col("yy"))).alias("explained"),
    )
