"""Row-level post operators: de-duplication, sampling, capture time, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.time import (
    MICROS_PER_HOUR,
    file_time,
    iso_instant,
    seconds_between,
    utc_date,
    utc_hour,
)
from feedscope.runtime import broadcast_if_small, store


def earliest_rows(posts: DataFrame, payload: list[str]) -> DataFrame:
    """One row per post_id: the earliest capture (then smallest source_file, then
    line_no) with its ``payload`` columns, and ``copies``, the number of stored rows.

    The pick is a ``min`` over a struct, so it combines map-side: a post redelivered
    many times still sends one partial row per partition through the shuffle.
    """
    best = F.min(F.struct("captured_at", "source_file", "line_no", *payload))
    return posts.groupBy("post_id").agg(best.alias("b"), F.count(F.lit(1)).alias("copies")).select(
        "post_id", "b.captured_at", "b.source_file", "b.line_no", *[f"b.{n}" for n in payload], "copies"
    )


def dedupe_posts(posts: DataFrame) -> DataFrame:
    return earliest_rows(posts.withColumn("text", F.col("data.text")), ["text"])


def sample_bucket(post_id) -> F.Column:
    """Bucket 0-9999 from the first 8 hex digits of the MD5 of the decimal post id.
    It depends on the id alone, so batch and stream keep the same posts."""
    pid = F.col(post_id) if isinstance(post_id, str) else post_id
    head = F.substring(F.md5(pid.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(10_000)).cast("int")


def sample_posts(posts: DataFrame, fraction: float = 0.01) -> DataFrame:
    cut = int(round(fraction * 10_000))
    return posts.select("post_id", sample_bucket("post_id").alias("bucket")).filter(
        F.col("bucket") < F.lit(cut)
    )


def sample_posts_by_language(posts: DataFrame, k: int = 100) -> DataFrame:
    """``k`` posts of each language, or all where there are fewer: those whose ids have the
    lowest MD5. Posts are taken as ``earliest_rows`` keeps them.

    Each task passes on its own lowest ``k`` of a language only, and texts are fetched for the
    chosen posts alone.
    """
    kept = earliest_rows(posts.withColumn("lang", F.col("data.lang")), ["lang"])
    lowest = Window.partitionBy("lang").orderBy(F.md5(F.col("post_id").cast("string")), "post_id")
    chosen = kept.withColumn("nth", F.row_number().over(lowest)).filter(F.col("nth") <= k)
    row = ["post_id", "captured_at", "source_file", "line_no"]
    chosen = broadcast_if_small(store(chosen.select(*row, "lang"), "language-sample"))
    texts = posts.select(*row, F.col("data.text").alias("text")).join(chosen, row)
    return texts.select("post_id", "lang", "text").dropDuplicates(["post_id"])


def late_posts(posts: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Stored rows captured more than ``threshold_seconds`` after their creation."""
    created = iso_instant("data.created_at")
    rows = posts.select("post_id", "source_file", created.alias("created_at"), "captured_at")
    late = (F.unix_micros("captured_at") - F.unix_micros("created_at")) > F.lit(
        threshold_seconds * 1_000_000
    )
    return rows.filter(F.col("created_at").isNotNull() & late).withColumn(
        "lag_seconds", seconds_between("captured_at", "created_at")
    )


def hourly_post_volume(posts: DataFrame) -> DataFrame:
    """Distinct posts per UTC creation hour and language (null language kept)."""
    hour = utc_hour(iso_instant("data.created_at"))
    return (
        posts.select(hour.alias("hour"), F.col("data.lang").alias("lang"), "post_id")
        .filter(F.col("hour").isNotNull())
        .groupBy("hour", "lang")
        .agg(F.count_distinct("post_id").alias("posts"))
    )


def with_file_time(posts: DataFrame) -> DataFrame:
    """Capture time recovered from the file name PREFIX-MILLIS-N, and its UTC date."""
    ft = file_time("source_file")
    return posts.withColumn("file_time", ft).withColumn("capture_date", utc_date(ft))


__all__ = [
    "MICROS_PER_HOUR",
    "dedupe_posts",
    "earliest_rows",
    "hourly_post_volume",
    "late_posts",
    "sample_bucket",
    "sample_posts",
    "sample_posts_by_language",
    "with_file_time",
]
