"""Countries named in texts, influence among accounts and predicted languages, against plain
versions on rows that are made up here."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedscope.functions.time import iso_instant
from feedscope.operators import accounts, countries, influence, post_languages
from feedscope.plans import text


def test_only_full_instants_are_read(spark):
    good = ["2026-03-02T03:25:03.370Z", "2026-03-02T03:25:03Z", "2026-03-02T05:25:03+02:00"]
    bad = ["12:30", "2026", "2026-03-02", "2026-03-02T03:25:03", "2026-03-02 03:25:03Z", "2026-13-02T03:25:03Z", "", None, "now"]
    rows = spark.createDataFrame([(s,) for s in good + bad], "s string").select("s", F.unix_seconds(iso_instant("s")).alias("t"))
    assert {r.s: r.t for r in rows.collect()} == {**dict.fromkeys(good, 1772421903), **dict.fromkeys(bad)}


def test_snapshots_are_sorted_by_post_counts_then_followers(spark):
    arrays = [([2, 1], [5, 5]), ([2], [9]), ([1, 9], [3, 3]), ([2, 1], [4, 9]), ([], []), ([None, 1], [1, 1])]
    rows = [([{"username": "u", "public_metrics": {"tweet_count": t, "followers_count": f}} for t, f in zip(*a)],) for a in arrays]
    metrics = "struct<followers_count:long,tweet_count:long>"
    frame = spark.createDataFrame(rows, f"data array<struct<username:string,public_metrics:{metrics}>>")
    got = [(r.Tweet_count, r.Followers) for r in accounts.snapshot_metrics_sorted(frame).collect()]
    assert got == [([], []), ([None, 1], [1, 1]), ([1, 9], [3, 3]), ([2], [9]), ([2, 1], [4, 9]), ([2, 1], [5, 5])]


def _pairs(spark, texts, names):
    posts = spark.createDataFrame([(k, (t,)) for k, t in enumerate(texts)], "post_id long, data struct<text:string>")
    posts = posts.withColumn("includes", F.lit(None).cast("struct<places:array<struct<country:string>>>"))
    known = spark.createDataFrame(names, "name string, alt_names array<string>")
    return {(r.post_id, r.referenced) for r in countries.post_country_pairs(posts, known).collect()}


def test_odd_country_names(spark):
    names = [("Tam", None), ("Isles of Tam", ["I.o.T.", "(Tam)"]), ("Quoted", [r"a\E|b", "", None]), ("Signs", ["★☆"]), ("Tam Two", ["tam"])]
    texts = ["TAM!", "the isles of tam", "tamtam _tam", "I.o.T. xI.o.T.", r"a\E|b", "b a", "★☆", "☆★ x", None, "", "isles of  tam", "(tam)"]
    want = {(0, "Tam"), (0, "Tam Two"), (1, "Isles of Tam"), (3, "Isles of Tam"), (4, "Quoted"), (6, "Signs"), (10, "Tam"), (10, "Tam Two"),
            (11, "Isles of Tam")}
    assert _pairs(spark, texts, names) == want
    assert _pairs(spark, texts, []) == set()


def test_many_country_names(spark):
    names = [(f"Republic of Land{k} East", None) for k in range(200_000)]
    texts = [f"from republic of land{k} east to republic of land{k}" for k in range(0, 200_000, 4_000)]
    assert _pairs(spark, texts, names) == {(k, f"Republic of Land{4_000 * k} East") for k in range(50)}


def test_influence_solves_its_equations(spark):
    draw = random.Random(6)
    links = {(draw.randrange(30), draw.randrange(12)) for _ in range(90)} | {(k, 0) for k in range(100, 130)} | {(0, 50), (50, 0)}
    links = {(a, b) for a, b in links if a != b}
    nodes = {n for link in links for n in link}
    out, into = defaultdict(list), defaultdict(int)
    for a, b in links:
        out[a].append(b)
        into[b] += 1
    value = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        shared = sum(v for n, v in value.items() if not out[n])
        new = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * shared / len(nodes))
        for a, v in value.items():
            for b in out[a]:
                new[b] += 0.85 * v / len(out[a])
        value = new
    frame = spark.createDataFrame(sorted(links), "source long, target long")
    got = {r.account_id: r for r in influence.influence_rank(frame).collect()}
    assert set(got) == nodes and all(got[n].resharers == into[n] for n in nodes)
    assert all(got[n].influence == pytest.approx(value[n], abs=1e-9) for n in nodes)
    assert influence.influence_rank(frame.limit(0)).collect() == []


def _post_rows(spark, rows):
    return spark.createDataFrame(
        [(k, None, f"f{k}", 1, (t, lang)) for k, t, lang in rows],
        "post_id long, captured_at timestamp, source_file string, line_no int, data struct<text:string,lang:string>",
    )


def test_held_out_posts_teach_nothing(spark):
    words = {"aa": "sun sea sky", "bb": "sol mar cielo", "cc": "海空日"}
    rows = [(k, words[lang], lang) for k, lang in enumerate(list(words) * 40)]
    rows += [(1000, "sky sea", "und"), (1001, "el mar", None), (1002, "空", "und"), (1003, "@sun 123", "und"), (1004, None, "und")]
    got = {r.post_id: r for r in post_languages.fill_unknown_languages(_post_rows(spark, rows)).collect()}
    assert {k: got[k].predicted for k in (1000, 1001, 1002)} == {1000: "aa", 1001: "bb", 1002: "cc"}
    assert got[1003].predicted in words and 1004 not in got
    held = {k for k, r in got.items() if r.held_out}
    assert len(held) > 10 and all(got[k].predicted == got[k].lang for k in held)
    changed = [(k, "mar mar" if k in held else t, "xx" if k in held else lang) for k, t, lang in rows]
    again = {r.post_id: r.predicted for r in post_languages.fill_unknown_languages(_post_rows(spark, changed)).collect()}
    assert all(again[k] == got[k].predicted for k in got if k not in held) and "xx" not in again.values()
    assert post_languages.fill_unknown_languages(_post_rows(spark, [(1, "a", "und")])).collect() == []


def test_most_held_out_languages_are_right(spark, sf001):
    held = [r for r in text.fill_unknown_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang == r.predicted for r in held) >= 0.9 * len(held) > 0
