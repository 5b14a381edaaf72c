"""Streams equal batch: the live jobs run over a table split into several files, one
file per micro-batch, then restart from their checkpoint after another file arrives
and count nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from feedscope.plans import accounts, feeds, geo, text
from feedscope.streaming import live, sinks
from tests.compare import spark_rows

PARTS = 4


@pytest.fixture
def split_tables(spark, tmp_path_factory):
    """Copies of the sf0.01 tables with posts, snapshots and feed lines split into
    PARTS files each, plus one held-back file per table for the restart check."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = str(tmp_path_factory.mktemp("tables"))
    full = str(tmp_path_factory.mktemp("full"))
    for name in ("places", "countries", "stream_rules", "watchlist"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{full}/{name}.parquet")
    held = {}
    for name in ("posts", "snapshots", "feed_lines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "feed_lines":
            bucket = F.abs(F.hash("source_file")) % (PARTS + 1)
        else:
            # Files arrive against capture order: the newest first, the oldest after a restart.
            bucket = F.greatest(F.lit(0), PARTS - F.floor((F.dayofmonth("captured_at") - 2) * (PARTS + 1) / 28))
        for i in range(PARTS):
            df.filter(bucket == i).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        held[name] = df.filter(bucket == PARTS)
        df.write.parquet(f"{full}/{name}.parquet")
    return root, full, held


def _restart(spark, job, split, name, work):
    root, full, held = split
    job(spark, root, work_dir=work, max_files_per_trigger=1)
    held[name].coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return job(spark, root, work_dir=work, max_files_per_trigger=1)


CASES = [
    ("echo_post_text_stream", live.echo_post_text_stream, geo.post_text_language, "posts", ["text"]),
    ("live_place_feed", live.live_place_feed, geo.place_counts, "posts", None),
    ("live_place_text", live.live_place_text, None, "posts", None),
    ("live_country_language_totals", live.live_country_language_totals, None, "posts", None),
    ("live_mention_totals", live.live_mention_totals, None, "posts", None),
    ("live_rule_match_counts", live.live_rule_match_counts, None, "posts", None),
    ("windowed_hashtag_counts_stream", live.windowed_hashtag_counts_stream, None, "posts", None),
    ("live_account_growth", live.live_account_growth, accounts.account_growth, "snapshots", None),
    ("live_expand_places", live.live_expand_places, geo.expand_places, "posts", None),
    ("live_land_feed_files", live.live_land_feed_files, feeds.land_feed_files, "feed_lines", None),
]


def _batch_expected(spark, name, full):
    posts = spark.read.parquet(f"{full}/posts.parquet")
    if name == "echo_post_text_stream":
        return posts.select(F.col("data.text").alias("text"))
    if name == "live_place_feed":
        return geo.geo.place_text(posts).select("Place")
    if name == "live_place_text":
        return geo.geo.place_text(posts)
    if name == "live_country_language_totals":
        return geo.geo.country_language_totals(posts)
    if name == "live_mention_totals":
        return text.text.mention_totals(posts)
    if name == "live_rule_match_counts":
        return text.rules.rule_row_counts(posts, spark.read.parquet(f"{full}/stream_rules.parquet"))
    if name == "windowed_hashtag_counts_stream":
        from feedscope.functions.text import hashtags
        from feedscope.functions.time import iso_instant, utc_hour

        rows = posts.select(utc_hour(iso_instant("data.created_at")).alias("window_start"),
                            F.array_distinct(hashtags("data.text")).alias("tags"))
        return (rows.filter(F.col("window_start").isNotNull())
                .select("window_start", F.explode("tags").alias("hashtag"))
                .groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("rows")))
    if name == "live_account_growth":
        return accounts.account_growth(spark, full)
    if name == "live_expand_places":
        return geo.expand_places(spark, full)
    if name == "live_land_feed_files":
        return feeds.land_feed_files(spark, full)
    raise KeyError(name)


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_after_restart(spark, split_tables, case, tmp_path):
    name, job, _, table, _ = case
    got = _restart(spark, job, split_tables, table, str(tmp_path / "work"))
    want = _batch_expected(spark, name, split_tables[1])
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_filtered_feed_capture_resumes_without_rewriting(spark, split_tables, tmp_path):
    root, full, held = split_tables
    out = str(tmp_path / "capture")
    text.capture_filtered_feed(spark, root, out_dir=out, max_files_per_trigger=1)
    held["posts"].coalesce(1).write.mode("append").parquet(f"{root}/posts.parquet")
    got = text.capture_filtered_feed(spark, root, out_dir=out, max_files_per_trigger=1)
    want = text.filtered_feed(spark.read.parquet(f"{full}/posts.parquet"),
                              spark.read.parquet(f"{full}/stream_rules.parquet"))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_totals_stay_right_while_old_batches_are_folded(spark, tmp_path):
    root, schema = str(tmp_path / "totals"), "k string, n bigint"
    count = lambda rows: rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    batch = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    write = sinks.totals_writer(count, root, ["k"], schema, fold_every=3)
    for n in range(11):
        write(batch, n)
    # A restart runs the last batch, here a folding one, again.
    write = sinks.totals_writer(count, root, ["k"], schema, fold_every=3)
    write(batch, 11)
    write(batch, 11)
    assert {tuple(r) for r in sinks.read_totals(spark, root, ["k"], schema).collect()} == {("a", 24), (None, 12)}
    assert len(os.listdir(root)) <= 9
