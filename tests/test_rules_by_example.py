"""The text, place and account rules on small rows built here, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedscope.functions import places as P
from feedscope.functions import text as T
from feedscope.operators import accounts, geo, rules
from feedscope.operators import text as text_ops
from feedscope.sources.feeds import classify_lines
from feedscope.sources.schemas import POSTS, SNAPSHOTS


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")


def _one(spark, values, expr):
    rows = _texts(spark, values).select("id", expr.alias("v")).orderBy("id").collect()
    return [r["v"] for r in rows]


def test_whole_text_mention_rule(spark):
    cases = {
        "@a hi": "@a",
        "@a @b hi": "@b",
        "@a hi @b": "@a",
        "RT @a: hi": None,
        "hi @a": None,
        "@a\nhi": "@a",
        "x\n@a hi": None,
        "@a hi\nx": None,
        "@a hi\n": None,
        "me@host ok": "@host",
        "@añb hi": None,
        None: None,
    }
    got = _one(spark, list(cases), T.whole_text_mention("t"))
    assert got == list(cases.values())
    lists = _one(spark, list(cases), T.whole_text_mention_list("t"))
    assert [x[0] if x else None for x in lists] == list(cases.values())


def test_tokenizers_and_raw_hashtags(spark):
    text = "#America #Cup #cup #cup, # #LatinAmerica #cup\tx\ny　z  "
    ws = _one(spark, [text], T.whitespace_tokens("t"))[0]
    assert ws == ["#America", "#Cup", "#cup", "#cup,", "#", "#LatinAmerica", "#cup", "x", "y　z"]
    sp = _one(spark, ["soccer Soccer soccer, soccer\nfan futbol  x "], T.space_tokens("t"))[0]
    assert sp == ["soccer", "Soccer", "soccer,", "soccer\nfan", "futbol", "x"]
    raw = _one(spark, [text], T.raw_hashtags("t", "america"))[0]
    assert raw == ["#Cup", "#cup", "#cup,", "#", "#cup"]
    assert _one(spark, [None], T.term_occurrences("t", "soccer")) == [0]


def test_normalised_hashtags_and_rule_tokens(spark):
    # "#Cafe" is followed by a combining acute accent, which ends the hashtag.
    got = _one(spark, ["#America! #AMERICA a#b ＃full # #Café ##x"], T.hashtags("t"))[0]
    assert got == ["#america", "#america", "#b", "#cafe", "#x"]
    toks = _one(spark, ["#AmericaFirst and #america! soccer,"], T.rule_tokens("t"))[0]
    assert toks == ["#americafirst", "and", "#america", "soccer"]


def test_retweet_prefix(spark):
    got = _one(spark, ["  RT @Ab_1: x", "RT @ab: y", "RT @ab x", "x RT @ab: y", None], T.retweet_source("t"))
    assert got == ["ab_1", "ab", None, None, None]


def test_place_regions(spark):
    names = ["Alba, D.C., Norland", "Norland", "Город, Страна", "Quarter, Town, Land", "a,b", "9 Ward"]
    got = _one(spark, names, P.region(F.col("t")))
    assert got == ["Norland", "Norland", None, "Land", "a,b", "9 Ward"]


def _posts(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def _post(pid, text=None, lang="en", places=None, file="sample_0306/sample-1772757112800-1", line=1):
    when = dt.datetime(2026, 3, 6, 12, 0, tzinfo=dt.timezone.utc)
    includes = None if places is None else {"places": places}
    return (pid, 7, when, file, line, {"text": text, "lang": lang, "created_at": "2026-03-06T11:00:00.000Z",
                                        "geo": None, "withheld": None}, includes)


def test_first_and_second_place_with_empty_and_missing_arrays(spark):
    p = {"id": "p1", "country": "Norland", "full_name": "Alba, Norland"}
    q = {"id": "p2", "country": "Sel", "full_name": "Port, Sel"}
    df = _posts(spark, [_post(1, places=[p]), _post(2, places=[]), _post(3, places=None),
                        _post(4, places=[p, q]), _post(4, places=[p, q])])
    assert {tuple(r) for r in geo.country_counts(df).collect()} == {("Norland", 3), (None, 1)}
    assert {tuple(r) for r in geo.second_place_counts(df).collect()} == {(None, 2), ("Port, Sel", 2)}


def test_language_filter_keeps_und_only_in_totals(spark):
    p = [{"id": "p1", "country": "Norland", "full_name": "Alba, Norland"}]
    df = _posts(spark, [_post(1, lang="und", places=p), _post(2, lang=None, places=p),
                        _post(3, lang="fund", places=p), _post(4, lang="en", places=p)])
    assert [tuple(r) for r in geo.country_language_counts(df).collect()] == [("Norland", "en", 1)]
    assert geo.country_language_totals(df).count() == 4


def test_rules_match_tokens_not_substrings(spark):
    r = spark.createDataFrame([(1, "#America", "america"), (2, " soccer", "soccer"), (3, "", "broken"),
                               (4, "SOCCER", None)], "rule_id bigint, value string, tag string")
    df = _posts(spark, [_post(1, "#AmericaFirst"), _post(2, "#america! and #soccer"), _post(3, "Soccer,"),
                        _post(4, None)])
    got = sorted(tuple(x) for x in rules.posts_matching_rules(df, r).collect())
    assert got == [(2, 1, "america"), (3, 2, "soccer"), (3, 4, None)]
    counts = {x["rule_id"]: x["posts"] for x in rules.rule_match_counts(df, r).collect()}
    assert counts == {1: 1, 2: 1, 4: 1}


def test_terms_count_exact_tokens(spark):
    df = _posts(spark, [_post(1, "soccer Soccer soccer, soccer\nfan futbol fútbol fútbol soccer")])
    assert {tuple(r) for r in text_ops.term_counts(df).collect()} == {("fútbol", 1), ("soccer", 2)}


def test_snapshot_deltas_with_duplicates_falls_and_flat_series(spark):
    def acc(i, name, followers, tweets):
        return {"id": str(i), "name": name, "username": name,
                "public_metrics": {"followers_count": followers, "following_count": 0,
                                   "tweet_count": tweets, "listed_count": 0}}
    t = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (2, 3, 4)]
    rows = [
        ("follower-1-0", t[0], [acc(1, "a", 10, 5), acc(2, "b", 7, 7)]),
        ("follower-1-0", t[0], [acc(1, "a", 10, 5), acc(2, "b", 7, 7)]),
        ("follower-2-0", t[1], [acc(2, "b", 7, 7), acc(1, "A", 8, 9), None]),
        ("follower-3-0", t[2], [acc(1, "a", 12, 9), acc(2, "b", 7, 7)]),
        ("follower-4-0", t[2], None),
    ]
    snaps = spark.createDataFrame(rows, SNAPSHOTS)
    obs = accounts.observations(snaps)
    growth = {(r["id"], r["captured_at"].day): (r["tweet_delta"], r["follower_delta"])
              for r in accounts.account_growth(obs).collect()}
    assert growth == {(1, 2): (None, None), (1, 3): (4, -2), (1, 4): (0, 4),
                      (2, 2): (None, None), (2, 3): (0, 0), (2, 4): (0, 0)}
    corr = {r["id"]: (r["intervals"], r["correlation"])
            for r in accounts.activity_follower_correlation(accounts.account_growth(obs)).collect()}
    assert corr[2] == (2, None)
    assert corr[1][0] == 2 and corr[1][1] == pytest.approx(-1.0)
    hist = [(r["username"], r["valid_to"]) for r in
            accounts.username_history(obs).filter("id = 1").orderBy("valid_from").collect()]
    assert [h[0] for h in hist] == ["a", "A", "a"] and hist[-1][1] is None
    assert accounts.unpivot_accounts(snaps).count() == 9


def test_feed_line_outcomes(spark):
    # Made-up feed lines for the test, including junk and a cut-off record.
    lines = [
        "", "\r", "   ", '{"data":{"id":"12","text":"x"}}', '{"data":{"id":12}}', '{"data":{"id":"1a"}}',
        '{"errors":[{"title":"x"}]}', "[1,2]", "null", '"s"', "<html></html>", '{"data":{"id":"3","te',
        '{"data":{"id":"4"}} {"x":1}', '{"data":{"id":"5"}},{"x":1}',
    ]
    df = spark.createDataFrame([("sample-1772757112800-1", i + 1, v) for i, v in enumerate(lines)],
                               "source_file string, line_no int, line string")
    got = [r["outcome"] for r in classify_lines(df).orderBy("line_no").collect()]
    assert got == ["blank", "blank", "blank", "landed", "no_post", "no_post", "no_post", "not_object",
                   "not_object", "not_object", "unparseable", "unparseable", "unparseable", "unparseable"]


def test_unpivot_width_pads_and_cuts(spark):
    def acc(i):
        return {"id": str(i), "name": "n", "username": f"u{i}",
                "public_metrics": {"followers_count": i, "following_count": 0, "tweet_count": i, "listed_count": 0}}
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    snaps = spark.createDataFrame([("f-1-0", when, [acc(1), acc(2)]),
                                   ("f-2-0", when, [acc(i) for i in range(1, 6)])], SNAPSHOTS)
    assert accounts.unpivot_accounts(snaps).count() == 7
    padded = accounts.unpivot_accounts(snaps, width=4).collect()
    assert len(padded) == 8
    assert sum(1 for r in padded if r["Username"] is None) == 2


def test_tag_filter_is_the_same_for_long_rule_lists(spark, monkeypatch):
    posts = spark.createDataFrame(
        [("f", n, n, t) for n, t in enumerate(["#A and #b", "#a", "none", None, "#c"])],
        "source_file string, line_no int, post_id long, text string",
    ).select("source_file", "line_no", "post_id", F.struct("text").alias("data"))
    r = spark.createDataFrame([(1, "#a", "x"), (2, " #B", "x"), (3, "#c", "y")], "rule_id long, value string, tag string")
    short = sorted(x.post_id for x in rules.rows_matching_tag(posts, r, "x").collect())
    monkeypatch.setattr(rules, "collect_bounded", lambda df: None)
    assert short == sorted(x.post_id for x in rules.rows_matching_tag(posts, r, "x").collect()) == [0, 1]
