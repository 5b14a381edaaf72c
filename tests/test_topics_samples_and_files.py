"""Filter expressions, samples by language, accounts by week, streamed snapshot files and merged
files, on rows that are made up here and on the given tables."""

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from feedscope.operators.compaction import add_batch, compact, read_compacted
from feedscope.operators.expressions import parse, posts_matching_expressions
from feedscope.plans import text
from feedscope.sources.files import read_snapshot_json
from feedscope.streaming import live
from tests.compare import duck


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _posts(spark, texts):
    return spark.createDataFrame([(i, (t,)) for i, t in enumerate(texts)], "post_id long, data struct<text:string>")


def _fits(node, words):
    """A plain evaluation of a made-up expression, given as nested tuples."""
    if node[0] == "has":
        n = len(node[1])
        return any(words[i:i + n] == node[1] for i in range(len(words)))
    if node[0] == "not":
        return not _fits(node[1], words)
    return (any if node[0] == "or" else all)(_fits(p, words) for p in node[1])


def _random(rng, depth):
    kind = rng.choice(["has", "has", "not", "or", "and"]) if depth else "has"
    if kind == "has":
        return "has", [rng.choice("abcd") for _ in range(rng.choice([1, 1, 2]))]
    return (kind, _random(rng, depth - 1)) if kind == "not" else (kind, [_random(rng, depth - 1) for _ in range(rng.choice([2, 3]))])


def _written(node):
    if node[0] == "has":
        return node[1][0] if len(node[1]) == 1 else f'"{" ".join(node[1])}"'
    if node[0] == "not":
        return f"-({_written(node[1])})"
    return "(" + (" OR " if node[0] == "or" else " ").join(map(_written, node[1])) + ")"


def test_expressions_equal_a_plain_evaluation(spark):
    rng = random.Random(5)
    rules = [(i, _random(rng, 3)) for i in range(60)]
    texts = [" ".join(w) for n in range(4) for w in itertools.product("abcd", repeat=n)] + [None]
    got = {tuple(r) for r in posts_matching_expressions(_posts(spark, texts), [(i, _written(n)) for i, n in rules]).collect()}
    assert got == {(p, i) for i, n in rules for p, t in enumerate(texts) if t is not None and _fits(n, t.split())}


def test_how_expressions_are_read(spark):
    texts = ["World-Cup today", "cup world", "#Cup", "either or both", None, ""]
    cases = {
        '"world cup"': {0}, "WORLD cup": {0, 1}, "#cup OR today": {0, 2}, '"either OR both"': {3}, "or": {3},
        "-cup": {2, 3, 5}, "(world": {0, 1}, "cup) today": {0}, "": set(), '"" ()': set(), "- !": set(), "cup - world": {0, 1},
    }
    rules = list(enumerate(cases))
    got = {tuple(r) for r in posts_matching_expressions(_posts(spark, texts), rules).collect()}
    assert got == {(p, i) for i, found in enumerate(cases.values()) for p in found}
    assert parse("a b OR c") == ("or", [("and", [("phrase", ["a"]), ("phrase", ["b"])]), ("phrase", ["c"])])


def test_many_expressions(spark):
    rules = [(i, f"(word{i} OR other{i}) the -never") for i in range(20_000)]
    found = posts_matching_expressions(_posts(spark, ["the word7", "the other19999 never", "the"]), rules)
    assert [tuple(r) for r in found.collect()] == [(0, 7)]


def test_sample_by_language_is_the_same_on_a_stream(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{_folder('odd')}/posts.parquet").repartition(5).write.parquet(f"{folder}/posts.parquet")
    batch = text.sample_posts_by_language(spark, folder, 3).collect()
    stream = live.live_sample_posts_by_language(spark, folder, 3, max_files_per_trigger=1)
    assert sorted(stream.collect(), key=str) == sorted(batch, key=str) and batch


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_by_week_are_near_the_exact_number(spark, folder):
    got = {(r.day, r.hashtag): r.authors for r in text.hashtag_reach_by_week(spark, _folder(folder)).collect()}
    want = {r[:2]: r[2] for r in duck(_folder(folder)).execute(text.HASHTAG_AUTHORS_BY_WEEK_SQL).fetchall()}
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_snapshot_files_stream_in_once(spark, scratch_dir):
    files, work = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "work")
    os.mkdir(files)
    # Made-up responses; the first one lacks fields that the second one has.
    for n, body in enumerate(['{"data":[{"id":"1"}]}', '{"data":[{"id":"1","username":"a","public_metrics":{"tweet_count":3}}]}', '{"data":[]}', "{"]):
        with open(os.path.join(files, f"users-{1_700_000_000_000 + n}-{n}"), "w") as f:
            f.write(body)
        got = live.stream_snapshots_json(spark, files, work).collect()
        assert sorted(got, key=str) == sorted(read_snapshot_json(spark, files).collect(), key=str) and len(got) == n + 1


def test_merged_files_hold_the_same_rows(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    schema = "n long, capture_date date"
    days = F.when(F.col("id") % 10 > 0, F.date_add(F.lit("2026-01-01"), (F.col("id") % 3).cast("int")))
    rows = spark.range(1000).select(F.col("id").alias("n"), days.alias("capture_date"))
    for n in range(4):
        add_batch(rows.where(f"n % 4 = {n}").repartition(9), root, n)
    before = read_compacted(spark, root, schema)
    compact(spark, root, schema, ["n"], rows_per_file=50)
    after = read_compacted(spark, root, schema)
    plain = sorted(map(str, rows.collect()))
    assert sorted(map(str, before.drop("file").collect())) == plain == sorted(map(str, after.drop("file").collect()))
    files = after.groupBy("file").agg(F.count("*").alias("n"), F.size(F.collect_set(F.coalesce("capture_date", F.lit("1900-01-01")))).alias("days")).collect()
    assert all(f.n <= 50 and f.days == 1 for f in files)
    assert all(d.files <= 1 + 2 * d.n / 50 for d in after.groupBy("capture_date").agg(F.count_distinct("file").alias("files"), F.count("*").alias("n")).collect())

    # A merge that broke off has no _SUCCESS file and does not count; other dates keep their files.
    add_batch(spark.sql("SELECT 5000L AS n, DATE'2026-01-02' AS capture_date"), root, 4)
    os.makedirs(os.path.join(root, "merge=4", "capture_date=2026-01-01"))
    assert read_compacted(spark, root, schema).count() == 1001
    compact(spark, root, schema, ["n"], rows_per_file=50)
    again = read_compacted(spark, root, schema)
    kept = lambda t: {r.file for r in t.where("capture_date = '2026-01-03'").collect()}
    assert again.count() == 1001 and kept(again) == kept(after)
    assert {re.search(r"merge=(\d)", r.file)[1] for r in again.where("capture_date = '2026-01-02'").collect()} == {"4"}
