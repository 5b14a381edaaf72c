"""Round trips and reruns: rolled files hold every line once, landing and merging
jobs add nothing when run again, and the raw-file readers see what was written."""

import os
from collections import Counter

from pyspark.sql import functions as F

from feedscope.operators.stored import merge_insert_only
from feedscope.plans import accounts, feeds, geo, text
from feedscope.sources.feeds import classify_lines, feed_file_stats
from feedscope.sources.files import read_feed_text, read_post_json, read_snapshot_json
from feedscope.streaming import live


def _folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_rolled_files_keep_every_line_once(spark, scratch_dir):
    src = _folder("odd")
    out = feeds.roll_feed_files(spark, src, lines_per_file=50, out_dir=os.path.join(scratch_dir, "roll"))
    got = Counter(r["line"] for r in out.collect())
    want = Counter(r["line"] for r in spark.read.parquet(f"{src}/feed_lines.parquet").collect())
    assert got == want
    sizes = Counter(r["file"] for r in out.collect())
    assert all(1 <= n <= 50 for n in sizes.values())
    # A second run resumes from the checkpoint and writes nothing new.
    again = feeds.roll_feed_files(spark, src, lines_per_file=50, out_dir=os.path.join(scratch_dir, "roll"))
    assert again.count() == sum(want.values())


def test_rolled_files_read_back_as_numbered_lines(spark, scratch_dir):
    src = _folder("odd")
    feeds.roll_feed_files(spark, src, lines_per_file=10, out_dir=os.path.join(scratch_dir, "roll"))
    lines = read_feed_text(spark, os.path.join(scratch_dir, "roll", "files"))
    assert Counter(r["line"] for r in lines.collect()) == Counter(
        r["line"] for r in spark.read.parquet(f"{src}/feed_lines.parquet").collect()
    )
    assert lines.agg(F.max("line_no")).first()[0] <= 10


def test_landing_again_adds_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "land")
    first = feeds.land_feed_files(spark, _folder(), root).count()
    second = feeds.land_feed_files(spark, _folder(), root).count()
    assert first == second > 0
    hist = os.path.join(scratch_dir, "history")
    n1 = accounts.land_account_snapshots(spark, _folder(), hist).count()
    n2 = accounts.land_account_snapshots(spark, _folder(), hist).count()
    assert n1 == n2 > 0


def test_landing_completes_files_that_are_there_in_part(spark, scratch_dir):
    lines = spark.read.parquet(f"{_folder()}/feed_lines.parquet")
    root = os.path.join(scratch_dir, "land")
    feeds.land_lines(lines.where("line_no % 3 = 1"), root)
    whole = feeds.land_feed_files(spark, _folder(), os.path.join(scratch_dir, "whole"))
    assert feeds.land_feed_files(spark, _folder(), root).count() == whole.count() > 0


def test_no_lines_land_as_an_empty_table(spark, scratch_dir):
    lines = spark.read.parquet(f"{_folder()}/feed_lines.parquet").limit(0)
    assert feeds.land_lines(lines, os.path.join(scratch_dir, "land")).count() == 0


def test_stray_brackets_do_not_land_and_any_string_id_is_a_post(spark):
    # Lines made up for this test.
    made = ['{"data":{"id":"4"}}', '{"data":{"id":"4"}}] junk', '{"data":{"id":"4"}}]', '{"data":{"id":"4"}}}', '{"data":{"id":"1a"}}', ""]
    lines = spark.createDataFrame([("sample-1772409600000-1", k, t) for k, t in enumerate(made)], "source_file string, line_no int, line string")
    outcomes = [r.outcome for r in classify_lines(lines).orderBy("line_no").collect()]
    assert outcomes == ["landed", "unparseable", "unparseable", "unparseable", "no_post", "blank"]
    stats = feed_file_stats(lines).first()
    assert (stats.lines, stats.blank, stats.posts, stats.other) == (6, 1, 2, 3)


def test_merges_are_idempotent(spark, scratch_dir):
    root = os.path.join(scratch_dir, "posts")
    a = Counter(map(tuple, feeds.merge_posts(spark, _folder(), root).collect()))
    b = Counter(map(tuple, feeds.merge_posts(spark, _folder(), root).collect()))
    assert a == b
    # No post id twice; every stored post id came in with batch one.
    ids = Counter(r[0] for r in a)
    assert max(ids.values()) == 1
    stored = {r["post_id"] for r in spark.read.parquet(f"{_folder()}/posts.parquet").select("post_id").collect()}
    assert {r[0] for r in a if r[-1] == 1} == stored
    cur = os.path.join(scratch_dir, "current")
    x = Counter(map(tuple, accounts.merge_latest_account_metrics(spark, _folder(), cur).collect()))
    y = Counter(map(tuple, accounts.merge_latest_account_metrics(spark, _folder(), cur).collect()))
    assert x == y


def test_filtered_feed_lands_bounded_files_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "feed")
    first = text.capture_filtered_feed(spark, _folder(), out)
    n = first.count()
    assert n > 0
    lines = spark.read.text(os.path.join(out, "feed", "batch-*"))
    files = Counter(r["f"] for r in lines.select(F.col("_metadata.file_name").alias("f")).collect())
    assert max(files.values()) <= 50 and sum(files.values()) == n
    assert text.capture_filtered_feed(spark, _folder(), out).count() == n


def _raw_posts(folder, name, *lines):
    # Made-up feed file for the test.
    os.makedirs(os.path.join(folder, "sample_0302"), exist_ok=True)
    with open(os.path.join(folder, "sample_0302", name), "w") as fh:
        fh.write("\n".join(lines))


def test_post_files_keep_bad_lines_and_stream_like_a_batch(spark, scratch_dir):
    folder, work = os.path.join(scratch_dir, "in put+"), os.path.join(scratch_dir, "work")
    _raw_posts(folder, "sample-1772421881900-1", '{"data":{"id":"1","text":"hi #a"}}', "", '{"data":{"id":"2","te')
    first = live.stream_posts_json(spark, folder, work)
    assert first.count() == 2
    _raw_posts(folder, "sample-1772421881900-2", '{"data":{"id":"3","lang":"en"}}', "[]", '{"errors":[]}')
    posts = read_post_json(spark, folder)
    assert posts.count() == posts.select("source_file").count() == 5
    rows = {(r.source_file[-1], r.id, r.text, r.lang, r.corrupt) for r in posts.collect()}
    assert rows == {
        ("1", "1", "hi #a", None, None), ("1", None, None, None, '{"data":{"id":"2","te'),
        ("2", "3", None, "en", None), ("2", None, None, None, "[]"), ("2", None, None, None, None),
    }
    assert {r.source_file for r in posts.collect()} == {f"sample_0302/sample-1772421881900-{n}" for n in (1, 2)}
    streamed = live.stream_posts_json(spark, folder, work)
    assert Counter(map(str, streamed.collect())) == Counter(map(str, posts.collect()))


def test_snapshot_files_read_one_row_each(spark, scratch_dir):
    # Made-up response files for the test.
    for name, body in {"follower-1772421881900-1": '{"data":[{"id":"1","username":"a"}]}', "other": '{"data":[]}'}.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(body)
    snapshots = read_snapshot_json(spark, scratch_dir)
    assert snapshots.count() == 2
    rows = {r.snapshot_file: r for r in snapshots.collect()}
    assert rows["follower-1772421881900-1"].data[0].username == "a" and rows["follower-1772421881900-1"].captured_at
    assert rows["other"].data == [] and rows["other"].captured_at is None


def test_inserting_keeps_stored_rows_and_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    merge_insert_only(root, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "k")
    files = {f: os.stat(os.path.join(root, "v000001", f)).st_mtime_ns for f in os.listdir(os.path.join(root, "v000001"))}
    table = merge_insert_only(root, spark.createDataFrame([(2, "new"), (3, "c")], "k int, v string"), "k")
    assert sorted(map(tuple, table.collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert files == {f: os.stat(os.path.join(root, "v000001", f)).st_mtime_ns for f in files}


def test_a_day_is_read_from_the_table_that_is_stored(spark, scratch_dir):
    stored = os.path.join(scratch_dir, "by_day")
    first = geo.capture_day_posts(spark, _folder(), store_dir=stored).collect()
    written = os.stat(os.path.join(stored, "_SUCCESS")).st_mtime_ns
    again = geo.capture_day_posts(spark, _folder(), store_dir=stored).collect()
    assert sorted(first) == sorted(again) != [] and os.stat(os.path.join(stored, "_SUCCESS")).st_mtime_ns == written
