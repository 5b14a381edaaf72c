"""Jobs whose answer SQL cannot state are checked against plain-Python versions
computed from the same rows, or against their documented error bounds."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from feedscope.plans import accounts, feeds, text
from tests.compare import duck


def _word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def _named(text_value: str, names: dict) -> set:
    low = text_value.lower()
    ordered = sorted(names, key=lambda n: (-len(n), n))
    found, i = set(), 0
    while i < len(low):
        if i > 0 and _word(low[i - 1]):
            i += 1
            continue
        for n in ordered:
            end = i + len(n)
            if low.startswith(n, i) and (end == len(low) or not _word(low[end])):
                found.update(names[n])
                i = end
                break
        else:
            i += 1
    return found


def _country_names(con) -> dict:
    names = defaultdict(set)
    for name, alts in con.execute("SELECT name, alt_names FROM countries").fetchall():
        for n in [name] + list(alts or []):
            if n:
                names[n.lower()].add(name)
    return names


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _posts(con):
    return con.execute(
        "SELECT post_id, data.text, includes.places IS NOT NULL, includes.places[1].country FROM posts"
    ).fetchall()


def test_referenced_countries_match_a_plain_scan(spark, folder):
    con = duck(folder)
    names = _country_names(con)
    pairs = {(pid, c) for pid, t, _, _ in _posts(con) if t is not None for c in _named(t, names)}
    want = Counter(c for _, c in pairs)
    got = {r["referenced"]: r["count"] for r in text.referenced_countries(spark, folder).collect()}
    assert got == dict(want)


def test_referenced_countries_by_origin_and_residence(spark, folder):
    con = duck(folder)
    names = _country_names(con)
    triples = {
        (pid, origin, c)
        for pid, t, geo, origin in _posts(con)
        if t is not None and geo
        for c in _named(t, names)
    }
    want = Counter((o, c) for _, o, c in triples)
    got = {(r["origin"], r["referenced"]): r["count"]
           for r in text.referenced_countries_by_origin(spark, folder).collect()}
    assert got == dict(want)
    res = defaultdict(lambda: [set(), set()])
    for pid, o, c in triples:
        if o:
            res[c][0 if o == c else 1].add(pid)
    rows = {r["referenced"]: r for r in text.resident_vs_foreigner(spark, folder).collect()}
    assert set(rows) == set(res)
    for c, (inside, outside) in res.items():
        assert rows[c]["residents"] == len(inside)
        assert rows[c]["foreigners"] == len(outside)
        assert rows[c]["resident_share"] == pytest.approx(len(inside) / (len(inside) + len(outside)))


def _post_tag_sets(con):
    rows = con.execute(
        r"SELECT post_id, lower(unnest(regexp_extract_all(data.text, '#[\p{L}\p{Nd}_]+'))) FROM posts"
    ).fetchall()
    sets = defaultdict(set)
    for pid, tag in rows:
        sets[pid].add(tag)
    return sets


def test_hashtag_expansion_matches_plain_rounds(spark, folder):
    con = duck(folder)
    sets = _post_tag_sets(con)
    total = Counter(t for s in sets.values() for t in s)
    members = {"#america": (0, None)}
    rnd = 0
    while True:
        rnd += 1
        current = set(members)
        co = Counter(t for s in sets.values() if s & current for t in s if t not in current)
        new = {t: c for t, c in co.items() if c >= 5 and c >= 0.2 * total[t]}
        if not new:
            break
        for t, c in new.items():
            members[t] = (rnd, c)
    got = {r["hashtag"]: (r["round"], r["support"])
           for r in text.hashtag_association_expansion(spark, folder).collect()}
    assert got == members


def test_approximate_counts_stay_within_bounds(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT data.lang, count(DISTINCT author_id) FROM posts GROUP BY 1").fetchall())
    got = {r["lang"]: r["authors"] for r in text.approx_distinct_authors_by_language(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 1 if v < 20 else 0)
    exact_days = dict(con.execute(r"""
        SELECT CAST(timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE) AS d,
               count(DISTINCT lower(h)) FROM (
          SELECT data.created_at AS created_at, unnest(regexp_extract_all(data.text, '#[\p{L}\p{Nd}_]+')) AS h FROM posts)
        WHERE TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL GROUP BY 1""").fetchall())
    got_days = {r["day"]: r["hashtags"] for r in text.approx_distinct_hashtags_by_day(spark, folder).collect()}
    assert set(got_days) == set(exact_days)
    for k, v in exact_days.items():
        assert abs(got_days[k] - v) <= max(0.05 * v, 1 if v < 20 else 0)


def test_approx_top_hashtags_bounds(spark, folder):
    con = duck(folder)
    sets = _post_tag_sets(con)
    exact = Counter(t for s in sets.values() for t in s)
    got = {r["hashtag"]: r["posts_estimate"] for r in text.approx_top_hashtags(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    if not exact:
        return
    t20 = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for tag, est in got.items():
        assert exact[tag] >= 0.98 * t20
        assert abs(est - exact[tag]) <= 0.02 * exact[tag]
    for tag, v in exact.items():
        if v > 1.02 * t20:
            assert tag in got


def test_follower_quantiles_fall_in_their_rank_window(spark, folder):
    con = duck(folder)
    latest = [r[0] for r in con.execute(accounts.MERGE_LATEST_ACCOUNT_METRICS_SQL).fetchall()]
    rows = con.execute(
        f"SELECT followers_count FROM ({accounts.MERGE_LATEST_ACCOUNT_METRICS_SQL}) WHERE followers_count IS NOT NULL"
    ).fetchall()
    values = sorted(r[0] for r in rows)
    n = len(values)
    (got,) = accounts.follower_count_quantiles(spark, folder).collect()
    assert got["accounts"] == n and len(latest) >= n
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        v = got[col]
        if n == 0:
            assert v is None
            continue
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, f"{col}={v} is not a population value"
        lo, hi = (q - 0.01) * n, (q + 0.01) * n
        assert positions[0] <= hi + 1 and positions[-1] >= lo - 1


def test_schema_report_lists_the_feed_fields(spark, folder):
    paths = {r["path"]: r["type"] for r in feeds.schema_report(spark, folder).collect()}
    for p in ("data.id", "data.text", "includes.places[].country"):
        assert paths.get(p) == "STRING"
