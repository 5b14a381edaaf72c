"""The enriched post table and the leading countries of each hour, against plain versions."""

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedscope.operators.countries import post_country_pairs
from feedscope.plans import enriched, geo, text
from feedscope.streaming import live


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_posts_equal_a_plain_version(spark, folder):
    src = _folder(folder)
    posts, places, countries, rules = (spark.read.parquet(f"{src}/{t}.parquet") for t in ("posts", "places", "countries", "stream_rules"))
    got = {r.post_id: r for r in enriched.enriched_posts(spark, src).collect()}
    first = {}
    for r in posts.collect():
        if r.post_id not in first or (r.captured_at, r.source_file, r.line_no) < first[r.post_id][0]:
            first[r.post_id] = ((r.captured_at, r.source_file, r.line_no), r)
    assert got.keys() == first.keys()
    place = {r.place_id: r.country for r in places.collect()}
    home = {r.author_id: r.home_country for r in geo.author_home_countries(spark, src).collect()}
    terms = [(r.rule_id, r.value.strip().lower()) for r in rules.collect()]
    single = posts.join(posts.groupBy("post_id").count().where("count = 1"), "post_id")
    named = {}
    for r in post_country_pairs(single, countries).collect():
        named.setdefault(r.post_id, set()).add(r.referenced)
    alone = {r.post_id for r in single.select("post_id").collect()}
    for post_id, (_, r) in first.items():
        row, words = got[post_id], re.findall(r"#?\w+", (r.data.text or "").lower())
        own = r.includes and r.includes.places and r.includes.places[0] and r.includes.places[0].country
        options = [("post", own), ("place", r.data.geo and place.get(r.data.geo.place_id)), ("author", home.get(r.author_id))]
        assert (row.origin_source, row.origin) == next(((s, c) for s, c in options if c), (None, None))
        assert (row.author_id, row.captured_at, row.text, row.lang) == (r.author_id, r.captured_at, r.data.text, r.data.lang)
        assert row.rule_ids == sorted({i for i, t in terms if t in words})
        assert row.hashtags == sorted({t.lower() for t in re.findall(r"#\w+", r.data.text or "")})
        if post_id in alone:
            assert row.countries == sorted(named.get(post_id, ()))


def test_leading_countries_while_posts_stream_in(spark, scratch_dir):
    src, folder = _folder("odd"), os.path.join(scratch_dir, "tables")
    posts = spark.read.parquet(f"{src}/posts.parquet")
    posts.repartition(3).write.parquet(f"{folder}/posts.parquet")
    countries = spark.read.parquet(f"{src}/countries.parquet")
    countries.write.parquet(f"{folder}/countries.parquet")
    work = os.path.join(scratch_dir, "work")
    live.current_country_leader(spark, folder, work, max_files_per_trigger=1)
    got = {tuple(r) for r in live.current_country_leader(spark, folder, work).collect()}

    seen = {}
    pairs = post_country_pairs(posts, countries, also={"created": F.unix_seconds(F.try_to_timestamp("data.created_at"))})
    for r in pairs.where("created is not null").collect():
        for n in range(1, 25):
            seen.setdefault((r.created // 3600 + n, r.referenced), set()).add(r.post_id)
    best = Counter()
    for (hour, _), ids in seen.items():
        best[hour] = max(best[hour], len(ids))
    at = lambda hour: dt.datetime.fromtimestamp(hour * 3600)
    assert got == {(at(h), c, len(ids)) for (h, c), ids in seen.items() if len(ids) == best[h]} and got
