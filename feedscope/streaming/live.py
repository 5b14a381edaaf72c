"""Live queries: posts, snapshots and feed lines read as streams.

Each ``start_*`` function starts a streaming query on a streaming DataFrame and returns
it, so a deployment can run it continuously (``trigger={"processingTime": ...}``).
The ``live_*`` jobs run the same query over a table directory with an
``availableNow`` trigger and return what the sink holds afterwards; run again with
the same ``work_dir`` they resume from the checkpoint and count nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import hashtags
from feedscope.functions.time import iso_instant, utc_hour
from feedscope.operators import accounts, countries, geo, posts as post_ops, rules, text
from feedscope.operators.buckets import merge_buckets, read_buckets
from feedscope.operators.stored import delete_folder
from feedscope.runtime import job_dir, many_files
from feedscope.sources import feeds
from feedscope.sources.files import read_post_json, read_snapshot_json
from feedscope.sources.tables import read_table, stream_table
from feedscope.streaming import places, sinks


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or job_dir(spark, name)


def _append_job(rows: DataFrame, spark: SparkSession, work: str) -> DataFrame:
    with many_files(spark):
        _run(sinks.start_files(rows, f"{work}/out", f"{work}/_checkpoint"))
    return spark.read.parquet(f"{work}/out")


def echo_post_text_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The text of every post as the stream delivers it (stateless, append)."""
    work = _work(spark, "echo_text", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    return _append_job(stream.select(F.col("data.text").alias("text")), spark, work)


def live_place_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The first place name of every geotagged post as it arrives."""
    work = _work(spark, "place_feed", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    return _append_job(geo.place_text(stream).select("Place"), spark, work)


def live_place_text(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """First place name and text of every geotagged post as it arrives."""
    work = _work(spark, "place_text", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    return _append_job(geo.place_text(stream), spark, work)


def _totals_job(posts: DataFrame, totals: Callable[[DataFrame], DataFrame], work: str, keys: list[str],
                schema: str, fold_every: int = sinks.FOLD_EVERY) -> DataFrame:
    _run(sinks.start_totals(posts, totals, f"{work}/out", f"{work}/_checkpoint", keys, schema, fold_every))
    return sinks.read_totals(posts.sparkSession, f"{work}/out", keys, schema)


def live_country_language_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of geotagged posts by first-place country and language; the full
    totals are written after every micro-batch."""
    work = _work(spark, "country_language_totals", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    out = _totals_job(stream, geo.country_language_totals, work, ["Country", "Language"],
                      "Country string, Language string, count bigint", fold_every=1)
    return out.orderBy(F.desc("count"))


def live_mention_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of the handle each post yields under the whole-text rule."""
    work = _work(spark, "mention_totals", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    return _totals_job(stream, text.mention_totals, work, ["value"], "value string, count bigint")


def live_rule_match_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running number of stored rows matching each rule; the rules are a static table
    joined to the stream."""
    work = _work(spark, "rule_match_counts", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    stream_rules = read_table(spark, data_dir, "stream_rules")
    return _totals_job(stream, lambda posts: rules.rule_row_counts(posts, stream_rules), work,
                       ["rule_id", "tag"], "rule_id bigint, tag string, rows bigint")


def windowed_hashtag_counts(posts: DataFrame) -> DataFrame:
    """Rows per hashtag and UTC hour of creation."""
    rows = posts.select(utc_hour(iso_instant("data.created_at")).alias("window_start"),
                        F.array_distinct(hashtags("data.text")).alias("tags"))
    return (
        rows.filter(F.col("window_start").isNotNull())
        .select("window_start", F.explode("tags").alias("hashtag"))
        .groupBy("window_start", "hashtag")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def windowed_hashtag_counts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly hashtag counts by creation time, maintained as posts stream in; a row still
    updates its hour however late it arrives."""
    work = _work(spark, "windowed_hashtags", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    return _totals_job(stream, windowed_hashtag_counts, work, ["window_start", "hashtag"],
                       "window_start timestamp, hashtag string, rows bigint")


def current_country_leader(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The country named most in the 24 hours before each full hour, ties included, while posts
    stream in. A late post counts for every hour it belongs to, a repeated one only once."""
    work = _work(spark, "country_leader", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    known = read_table(spark, data_dir, "countries")
    mentions = _totals_job(stream, lambda posts: countries.country_mentions_by_hour(posts, known), work, ["post_id", "hour", "referenced"],
                           "post_id bigint, hour timestamp, referenced string, rows bigint")
    return countries.leading_countries(mentions)


def account_growth_writer(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that merges snapshots into a history of accounts with their
    changes. Only buckets with accounts of the batch are worked out and written again; what
    this run wrote before is deleted once two later merges have replaced it."""
    replaced: list[list[str]] = []
    written: set[int] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = accounts.elements(batch).filter(F.col("id").isNotNull())
        old = merge_buckets(root, rows, "id", accounts.growth_history, batch_id + 1)
        written.add(batch_id + 1)
        replaced.append([f for f in old if int(f.split("/")[-2].removeprefix("v")) in written])
        if len(replaced) > 1:
            for folder in replaced.pop(0):
                delete_folder(spark, folder)

    return write


def live_account_growth(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-account deltas maintained as snapshot files stream in, in any order: a snapshot that
    arrives late also corrects the delta that follows it."""
    work = _work(spark, "account_growth", work_dir)
    stream = stream_table(spark, data_dir, "snapshots", max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", f"{work}/_checkpoint")
    _run(writer.foreachBatch(account_growth_writer(f"{work}/out")).trigger(availableNow=True).start())
    stored = "id bigint, captured_at timestamp, username string, tweet_delta bigint, follower_delta bigint"
    return read_buckets(spark, f"{work}/out", stored).withColumnRenamed("username", "Username")


def live_expand_places(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each post's place, with both posts and places read as streams, in any order."""
    work = _work(spark, "expand_places", work_dir)
    posts, known = (stream_table(spark, data_dir, t, max_files_per_trigger) for t in ("posts", "places"))
    _run(places.start_expand_places(posts, known, f"{work}/out", f"{work}/_checkpoint"))
    return places.read_expanded(spark, f"{work}/out")


def stream_posts_json(spark: SparkSession, folder: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of raw post files that keep arriving in ``folder``, each file taken once."""
    work = _work(spark, "posts_json", work_dir)
    return _append_job(read_post_json(spark, folder, True, max_files_per_trigger), spark, work)


def stream_snapshots_json(spark: SparkSession, folder: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of follower-lookup files that keep arriving in ``folder``, each taken once."""
    work = _work(spark, "snapshots_json", work_dir)
    return _append_job(read_snapshot_json(spark, folder, True, max_files_per_trigger), spark, work)


def live_sample_posts_by_language(spark: SparkSession, data_dir: str, k: int = 100, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The same posts as ``sample_posts_by_language`` gives for all that has streamed in. An
    earlier copy that arrives late can change a post's language, so all rows are kept."""
    work = _work(spark, "language_sample", work_dir)
    stream = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    row = ["post_id", "captured_at", "source_file", "line_no", F.struct("data.lang", "data.text").alias("data")]
    return post_ops.sample_posts_by_language(_append_job(stream.select(*row), spark, work), k)


def live_land_feed_files(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Land feed files continuously: posts and quarantined lines of published files are
    appended, partitioned by outcome and capture date, through the file sink's commit
    log, so each file lands exactly once across restarts. Returns the landed posts."""
    work = _work(spark, "land_feed_stream", work_dir)
    stream = stream_table(spark, data_dir, "feed_lines", max_files_per_trigger)
    _run(sinks.start_files(feeds.lines_to_store(stream), f"{work}/table", f"{work}/_checkpoint",
                           partition_by=["outcome", "capture_date"]))
    return feeds.landed_posts(spark.read.parquet(f"{work}/table"))
