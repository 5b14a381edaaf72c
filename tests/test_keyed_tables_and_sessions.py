"""Merges that leave other buckets alone, places that arrive late, bursts of posts and the
report of questions, on rows that are made up here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedscope.operators import sessions
from feedscope.operators.buckets import merge_buckets, newest_buckets, read_buckets
from feedscope.operators.rules import audit_deliveries
from feedscope.plans import questions
from feedscope.sources.schemas import TABLE_SCHEMAS
from feedscope.streaming import live, places


def _files(spark, root):
    folders = {b: f.removeprefix("file:") for b, f in newest_buckets(spark, root).items()}
    return {b: {f: os.stat(os.path.join(d, f)).st_mtime_ns for f in os.listdir(d)} for b, d in folders.items()}


def test_merges_rewrite_only_changed_buckets(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    latest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    frame = lambda *rows: spark.createDataFrame(rows, "k bigint, v int")
    table = lambda: dict(map(tuple, read_buckets(spark, root, "k bigint, v int").collect()))
    assert table() == {}
    merge_buckets(root, frame(*((k, 5) for k in range(200))), "k", latest, buckets=8)
    before = _files(spark, root)
    assert len(before) == 8
    merge_buckets(root, frame((3, 9), (4, 1), (3, 7)), "k", latest, buckets=8)
    assert table() == {**dict.fromkeys(range(200), 5), 3: 9}
    after = _files(spark, root)
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    merge_buckets(root, frame(), "k", latest, buckets=8)
    assert _files(spark, root) == after
    # An unfinished merge does not count, and the next one under its number replaces it.
    os.makedirs(os.path.join(root, "v000003", "bucket=0"))
    assert _files(spark, root) == after
    merge_buckets(root, frame((3, 10)), "k", latest, number=3, buckets=8)
    assert table()[3] == 10 and len(table()) == 200


def _snapshot(spark, folder, name, hour, counts):
    metrics = [("followers_count", n) for n in counts]
    data = [{"id": str(k), "username": f"u{k}", "public_metrics": {c: n, "tweet_count": n * 2}} for k, (c, n) in enumerate(metrics)]
    rows = [(name, dt.datetime(2026, 3, 2, hour), data)]
    frame = spark.createDataFrame(rows, TABLE_SCHEMAS["snapshots"])
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/snapshots.parquet")


def test_late_snapshots_correct_the_next_change(spark, scratch_dir):
    run = lambda: {(r.id, r.captured_at.hour): r.follower_delta for r in live.live_account_growth(spark, scratch_dir, f"{scratch_dir}/work", 1).collect()}
    _snapshot(spark, scratch_dir, "a", 1, [10, 20])
    _snapshot(spark, scratch_dir, "c", 9, [15, 20])
    assert run() == {(0, 1): None, (1, 1): None, (0, 9): 5, (1, 9): 0}
    _snapshot(spark, scratch_dir, "b", 5, [12])
    _snapshot(spark, scratch_dir, "b", 5, [12])
    assert run() == {(0, 1): None, (1, 1): None, (0, 5): 2, (0, 9): 3, (1, 9): 0}


def test_places_may_arrive_after_their_posts(spark, scratch_dir):
    post = lambda *rows: spark.createDataFrame(rows, "post_id bigint, place_id string")
    known = lambda *rows: spark.createDataFrame(rows, places.PLACE_SCHEMA)
    both = lambda posts, found: posts.select(F.struct("*").alias("post")).unionByName(found.select(F.struct("*").alias("place")), allowMissingColumns=True)
    write = places.places_writer(scratch_dir)
    result = lambda: sorted((r.post_id, r.place_id, r.country) for r in places.read_expanded(spark, scratch_dir).collect())
    write(both(post((1, "a"), (1, "a"), (2, "b"), (3, None), (4, "x")), known(("b", "B", "bb", "b"))), 0)
    assert result() == [(1, "a", None), (1, "a", None), (2, "b", "bb"), (3, None, None), (4, "x", None)]
    for _ in range(2):  # a batch that runs again adds nothing
        write(both(post((5, "a")), known(("a", "A", "aa", "a"), ("a", "A", "aa", "a"))), 1)
    assert result() == [(1, "a", "aa"), (1, "a", "aa"), (2, "b", "bb"), (3, None, None), (4, "x", None), (5, "a", "aa")]


def test_sessions_join_over_hours_and_end_after_the_gap(spark):
    second = lambda s: dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=s)
    moments = [("a", s) for s in (0, 1800, 3600, 3600, 5401, 9000)] + [("b", 1799), ("b", 3601)]
    frame = spark.createDataFrame([(a, second(s)) for a, s in moments], "author_id string, created_at timestamp")
    got = {(r.author_id, r.start, r.end, r.posts) for r in sessions.sessions(frame).collect()}
    assert got == {("a", second(0), second(3600), 4), ("a", second(5401), second(5401), 1), ("a", second(9000), second(9000), 1),
                   ("b", second(1799), second(1799), 1), ("b", second(3601), second(3601), 1)}
    observed = [("a", 0, 1), ("a", 3600, 2), ("a", 3601, 3), ("a", 5401, 4), ("a", 8000, None)]
    obs = spark.createDataFrame([(a, second(s), n) for a, s, n in observed], "id string, captured_at timestamp, followers_count long")
    around = {(r.author_id, r.start): (r.followers_before, r.followers_after) for r in sessions.followers_around(sessions.sessions(frame), obs).collect()}
    assert around == {("a", second(0)): (1, 3), ("a", second(5401)): (4, None), ("a", second(9000)): (4, None),
                      ("b", second(1799)): (None, None), ("b", second(3601)): (None, None)}


def test_deliveries_are_confirmed_by_the_text(spark):
    landed = spark.createDataFrame(
        [(1, "Go #America!", [7, 7, 8]), (1, None, [7]), (2, "america", [7, None, 99]), (3, "x", None)],
        "post_id bigint, text string, rule_ids array<bigint>",
    )
    rules = spark.createDataFrame([(7, " #AMERICA ", "a"), (8, "", None), (9, "x", "b")], "rule_id bigint, value string, tag string")
    got = {(r.rule_id, r.tag, r.delivered, r.confirmed) for r in audit_deliveries(landed, rules).collect()}
    assert got == {(7, "a", 2, 1), (8, None, 1, 0), (9, "b", 0, 0), (99, None, 1, 0)}


def test_leading_answers_keep_ties(spark):
    rows = [("1", None, "a", 3.0), ("1", None, "b", 3.0), ("1", None, "c", 2.0), ("2", "1", "d", 1.0), ("2", "2", None, 5.0)]
    got = questions.leading_answers(spark.createDataFrame(rows, "question string, subject string, answer string, value double"))
    assert {r.answer for r in got.collect()} == {"a", "b", "d", None}


def test_question_report_with_and_without_rows(spark, sf001, scratch_dir):
    rows = questions.question_report(spark, sf001).collect()
    assert {r.question for r in rows} == {"1a", "1b", "1c", "2", "3", "4", "5"}
    assert sorted({r.subject for r in rows if r.question == "2"}) == list("1234567")
    assert len({(r.question, r.subject, r.answer) for r in rows}) == len(rows)
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert [tuple(r) for r in questions.question_report(spark, scratch_dir).orderBy("question").collect()] == [
        ("1c", None, None, None), ("5", None, None, None)
    ]
