"""Readers for feeds landed as files: newline-delimited JSON posts, one-object-per-file
follower snapshots, and raw text lines with their line numbers.

Files are read as text and parsed by declared types, so neither the columns nor the number
of rows depends on what the files hold or on which columns a job selects. File names carry
the capture time (``<prefix>-<epoch millis>-<n>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import file_time
from feedscope.sources.feeds import BLANK, OBJECT_START, parse_lines
from feedscope.sources.schemas import PLACES, RAW_SNAPSHOT


def _below(spark: SparkSession, folder: str):
    """The path of each row's file below ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    depth = len([p for p in root.toUri().getPath().split("/") if p])
    # What follows the scheme and authority, which may be missing or empty.
    inside = F.regexp_replace(F.col("_metadata.file_path"), r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    parts = F.array_remove(F.split(inside, "/"), "")
    name = F.array_join(F.slice(parts, depth + 1, F.greatest(F.size(parts) - depth, F.lit(1))), "/")
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _reader(spark: SparkSession, stream: bool, max_files_per_trigger: int | None):
    reader = (spark.readStream if stream else spark.read).option("recursiveFileLookup", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def read_post_json(spark: SparkSession, folder: str, stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One row for each line of the post files below ``folder`` that is not blank.

    ``source_file`` is the file's path below the folder. A line that is not exactly one JSON
    object is kept unchanged in ``corrupt`` and fills no other field.
    """
    lines = _reader(spark, stream, max_files_per_trigger).format("text").load(folder).select(
        _below(spark, folder).alias("source_file"), F.col("value").alias("line")
    )
    parsed = parse_lines(lines.filter(~F.col("line").rlike(BLANK)))
    whole = ~F.col("_bad") & F.col("line").rlike(OBJECT_START)

    def field(path: str, kind: str):
        return F.when(whole, F.try_variant_get("_v", path, kind))

    return parsed.select(
        "source_file",
        field("$.data.id", "string").alias("id"),
        field("$.data.text", "string").alias("text"),
        field("$.data.lang", "string").alias("lang"),
        field("$.data.geo.place_id", "string").alias("place_id"),
        field("$.data.geo.coordinates.coordinates", "array<double>").alias("coordinates"),
        field("$.includes.places", PLACES.simpleString()).alias("places"),
        F.when(~whole, F.col("line")).alias("corrupt"),
    )


def read_snapshot_json(spark: SparkSession, folder: str, stream: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Follower-lookup responses, one JSON object per file: (snapshot_file, captured_at, data).
    A file that is not such an object has null ``data``."""
    reader = _reader(spark, stream, max_files_per_trigger).option("wholetext", "true")
    files = reader.format("text").load(folder)
    name = F.regexp_extract(_below(spark, folder), r"([^/]*)\z", 1)
    return files.select(
        name.alias("snapshot_file"),
        F.from_json("value", RAW_SNAPSHOT).getField("data").alias("data"),
    ).select("snapshot_file", file_time("snapshot_file").alias("captured_at"), "data")


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of feed files with their 1-based line numbers: (source_file, line_no, line).

    Each file is read whole and split at LF, so a line keeps a trailing CR; feed files
    are bounded (at most a thousand lines), so one file is one small task.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select(
        F.regexp_extract("path", r"([^/]*)\z", 1).alias("source_file"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    ).select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
