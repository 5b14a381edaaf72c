"""The effect of posting on followers against a plain least-squares fit with one column for
each account and each day. The observations below are made up for the test."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from feedscope.operators.panel import activity_effect
from feedscope.plans import accounts
from tests.compare import duck

SCHEMA = "id long, captured_at timestamp, followers_count long, tweet_count long"
START = dt.datetime(2026, 3, 2, 1)


def _plain(rows):
    """accounts, intervals, effect and explained of observations (id, time, followers, posts)."""
    intervals, last = [], {}
    for who, at, followers, posts in sorted(rows, key=lambda r: r[:2]):
        if who in last:
            f, p = last[who]
            if None not in (f, p, followers, posts) and f > 0:
                intervals.append((who, at.date(), posts - p, (followers - f) / f))
        last[who] = followers, posts
    if not intervals:
        return 0, 0, None, None
    ids, days = (sorted({r[k] for r in intervals}) for k in (0, 1))
    constants = np.array([[r[0] == i for i in ids] + [r[1] == d for d in days] for r in intervals], float)
    x, y = (np.array([r[k] for r in intervals], float) for k in (2, 3))
    x, y = (v - constants @ np.linalg.lstsq(constants, v, rcond=None)[0] for v in (x, y))
    if x @ x < 1e-15:
        return len(ids), len(intervals), None, None
    return len(ids), len(intervals), x @ y / (x @ x), None if y @ y < 1e-20 else (x @ y) ** 2 / (x @ x) / (y @ y)


def _same(got, want):
    assert (got.accounts, got.intervals) == want[:2]
    for a, b in zip((got.effect, got.explained), want[2:]):
        assert a == (b if b is None else pytest.approx(b, rel=1e-7, abs=1e-13))


def _observed(seed, n_accounts, n_days, share):
    draw = random.Random(seed)
    for who in range(n_accounts):
        followers, posts = draw.randrange(50, 5000), 10
        for hour in range(0, 24 * n_days, 8):
            new = draw.randrange(-1, 9)
            posts, followers = posts + new, followers + 3 * new + draw.randrange(-9, 10 + hour % 24)
            if draw.random() < share:
                yield who, START + dt.timedelta(hours=hour), followers if draw.random() < 0.95 else None, posts


def _apart():
    """Accounts that are never observed on the same days, so that days fall into two groups."""
    for who, at, followers, posts in _observed(5, 8, 6, 1):
        yield who, at + dt.timedelta(days=30 * (who % 2)), followers, posts


CASES = {
    "regular": list(_observed(1, 12, 9, 1)),
    "sparse": list(_observed(2, 25, 20, 0.15)),
    "apart": list(_apart()),
    "same number of posts": [(i, START + dt.timedelta(days=d), 100 + i * d * d, 7 * d) for i in range(4) for d in range(5)],
    "steady followers": [(i, START + dt.timedelta(days=d), 100, i * d * d) for i in range(4) for d in range(5)],
    "one interval": [(1, START, 5, 1), (1, START + dt.timedelta(days=1), 6, 2)],
    "no followers before": [(1, START, 0, 1), (1, START + dt.timedelta(days=1), 6, 2)],
    "nothing": [],
}


@pytest.mark.parametrize("case", CASES)
def test_effect_equals_a_plain_fit(spark, case):
    (got,) = activity_effect(spark.createDataFrame(CASES[case], SCHEMA)).collect()
    _same(got, _plain(CASES[case]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effect_over_snapshots(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck(data_dir).execute(
        "SELECT id, timezone('UTC', captured_at), followers_count, tweet_count FROM "
        f"({accounts.LAND_ACCOUNT_SNAPSHOTS_SQL}) WHERE captured_at IS NOT NULL"
    ).fetchall()
    (got,) = accounts.activity_effect_on_followers(spark, data_dir).collect()
    _same(got, _plain(rows))
